"""Article schema and the column functions that read articles off the wire.

An article travels as one UTF-8 JSON object.  Parsing is permissive: a value
that is not a JSON object gives nulls, a field of the wrong type is null while
its siblings survive, and ``pub_date`` is read only in the archive's own
timestamp forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eleven article fields, in wire order.
ARTICLE_FIELDS = (
    "_id", "abstract", "web_url", "lead_paragraph", "source", "headline",
    "keywords", "pub_date", "section_name", "subsection_name", "type_of_material",
)

KEYWORD_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("major", T.StringType()),
])
KEYWORDS_TYPE = T.ArrayType(KEYWORD_TYPE)
HEADLINE_TYPE = T.MapType(T.StringType(), T.StringType())


def article_schema(pub_date_type: T.DataType = T.TimestampType()) -> T.StructType:
    """The typed article; every field nullable."""
    types = {"headline": HEADLINE_TYPE, "keywords": KEYWORDS_TYPE, "pub_date": pub_date_type}
    return T.StructType([T.StructField(f, types.get(f, T.StringType())) for f in ARTICLE_FIELDS])


ARTICLE_SCHEMA = article_schema()
# On the wire pub_date is text; it is read by parse_pub_date, not by the JSON reader.
WIRE_SCHEMA = article_schema(T.StringType())

# pub_date forms of the archive: seconds precision and an offset Z, +HHMM or +HH:MM.
PUB_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:?[0-9]{2})$"
PUB_DATE_FORMATS = ("yyyy-MM-dd'T'HH:mm:ssXX", "yyyy-MM-dd'T'HH:mm:ssXXX")
# How pub_date is written back to the wire: UTC with a +0000 offset.
PUB_DATE_WRITE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss+0000"


def parse_pub_date(text: Column) -> Column:
    """Read pub_date text as an instant; any other form gives null, never an error."""
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in PUB_DATE_FORMATS])
    return F.when(text.rlike(PUB_DATE_SHAPE), parsed)


def decode_value(value: Column) -> Column:
    """Message bytes as UTF-8 text, unchanged; null stays null."""
    return value.cast("string")


def head_main(headline: Column) -> Column:
    """The headline's ``main`` entry (exact key); null when absent."""
    return headline.getItem("main")


def json_value_kind(text: Column) -> Column:
    """Why a message value is not a JSON object: ``null``, ``empty``,
    ``not_json`` or ``not_object``; null when it is an object."""
    return (F.when(text.isNull(), F.lit("null"))
            .when(text == "", F.lit("empty"))
            .when(is_json_object(text), F.lit(None).cast("string"))
            .when(_starts_object(text) | F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNull(), F.lit("not_json"))
            .otherwise(F.lit("not_object")))


def _json_items(text: Column, item: T.DataType) -> Column:
    """The JSON values in a text, read as the items of an array.

    The brackets make the reader go on to the end of the text, so anything
    after the first value makes the result null or gives it a second item.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(item), 
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def _starts_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\r\n")).startswith("{")


def is_json_object(text: Column) -> Column:
    """True when the whole text is one standard JSON object (any members)."""
    return F.coalesce(_starts_object(text) & (F.size(_json_items(text, T.StringType())) == 1), F.lit(False))


def with_article(df: DataFrame, text_col: str, keep: tuple[str, ...] = (),
                 fields: tuple[str, ...] = ARTICLE_FIELDS) -> DataFrame:
    """Parse a JSON text column into typed article columns.

    The JSON is parsed once per row.  The typed fields come out of a one-row
    generator, so a later filter on a parsed field (say, on keywords) is
    applied to the parsed rows instead of being pushed beneath the parse as a
    second parser over the text.
    """
    schema = T.StructType([f for f in WIRE_SCHEMA.fields if f.name in fields])
    text = F.col(text_col)
    items = df.select(*keep, F.when(_starts_object(text), _json_items(text, schema)).alias("_items"))
    wire = items.select(*keep, F.when(F.size("_items") == 1, F.get("_items", F.lit(0))).alias("_article"))
    cols = []
    for f in fields:
        c = F.col("_article")[f]
        if f == "pub_date":
            c = parse_pub_date(c)
        cols.append(c.alias(f))
    return wire.select(*keep, F.inline(F.array(F.struct(*cols))))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def event_time(pub_date: Column) -> Column:
    """The event time of an article: pub_date cut to whole seconds."""
    return F.date_trunc("second", pub_date)


def article_json(cols: list[Column] | None = None) -> Column:
    """Serialize the eleven article columns to JSON text with nulls kept and
    pub_date in the wire form, so reading it back gives the same fields."""
    cols = cols or [F.col(f) for f in ARTICLE_FIELDS]
    fields = []
    for f, c in zip(ARTICLE_FIELDS, cols):
        if f == "pub_date":
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), PUB_DATE_WRITE_FORMAT)
        fields.append(c.alias(f))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
