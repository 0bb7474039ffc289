"""Text codecs for the feeds, as Spark column expressions (no per-row Python).

* Sales topic messages: JSON objects whose fields may be quoted or bare.
  Every field is read as text, so '"42.38"' and '42.38' decode alike, and
  conversion happens afterwards with a strict number pattern.
* SOAP target responses: namespace prefixes are stripped, then the envelope
  is parsed with a declared schema that keeps Target as an array of structs,
  so a target missing a child never shifts fields between targets.
* CSV drops: the whole file text is split into lines and fields with
  higher-order array functions; columns bind by header name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"

# A decimal number: optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

SALE_FIELDS = ("sale_id", "seller_id", "city_id", "sale_amount")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_schema(fields, corrupt: bool = True) -> StructType:
    cols = [StructField(f, StringType()) for f in fields]
    if corrupt:
        cols.append(StructField(CORRUPT, StringType()))
    return StructType(cols)


def parse_json_object(payload: Column | str, fields) -> Column:
    """Parse a JSON object reading the given keys as text; null when the payload is anything but one JSON object.

    The payload is read as the only element of an array, so that text after
    the object, or a second object, makes it invalid.
    """
    p = _col(payload)
    wrapped = F.concat(F.lit("["), p, F.lit("]"))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, ArrayType(text_schema(fields, corrupt=False)), options)
    return let(parsed, lambda objects: F.when(F.size(objects) == 1, F.get(objects, F.lit(0))))


def number_as_written(payload: Column | str, field: str, value: Column) -> Column:
    """A field's text; of a bare number with a fraction or an exponent the digits as written, which parsing changes ('1.10', '1e5')."""
    written = F.regexp_extract(_col(payload), rf'"{field}"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1)
    same = written.try_cast("double") == value.try_cast("double")
    return F.when(value.contains(".") & same, written).otherwise(value)


def decimal_text_to_double(text: Column | str) -> Column:
    """A decimal number's text (exponent allowed) as a double; null for anything else."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))


def finite_or_null(x: Column) -> Column:
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def decode_sale_payload(payload: Column | str) -> Column:
    """Struct of sale_id, seller_id, city_id (text), sale_amount (finite double) and status.

    status, first match wins: 'bad_json', 'missing_seller', 'bad_amount', 'ok'.
    For 'bad_json' every field is null.
    """
    obj = parse_json_object(payload, SALE_FIELDS)
    amount = finite_or_null(decimal_text_to_double(obj.getField("sale_amount")))
    status = (
        F.when(obj.isNull(), F.lit("bad_json"))
        .when(obj.getField("seller_id").isNull(), F.lit("missing_seller"))
        .when(amount.isNull(), F.lit("bad_amount"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(
        *(number_as_written(payload, name, obj.getField(name)).alias(name) for name in ("sale_id", "seller_id", "city_id")),
        amount.alias("sale_amount"),
        status.alias("status"),
    )


def encode_json(*cols: Column) -> Column:
    """A JSON object of the given columns, null fields written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


# ---------------------------------------------------------------- SOAP / XML

TARGET_SCHEMA = StructType(
    [
        StructField(
            "Body",
            StructType(
                [
                    StructField(
                        "GetSalesTargetsResponse",
                        StructType(
                            [
                                StructField(
                                    "Target",
                                    ArrayType(
                                        StructType(
                                            [
                                                StructField("SellerId", StringType()),
                                                StructField("MonthlyTarget", StringType()),
                                            ]
                                        )
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        ),
        StructField(CORRUPT, StringType()),
    ]
)

# A CDATA section, which stays as it is, or a tag's prefix.
_PREFIX = r"(<!\[CDATA\[(?s:.*?)\]\]>)|(?<=<|</)[A-Za-z_][A-Za-z0-9_.-]*:"
_COMMENT = r"(?s)<!--.*?-->"
_ROOT = r"^\s*(?:<\?xml[^>]*\?>\s*)?<([A-Za-z_][A-Za-z0-9_.-]*)"

# What may stand before, between and after elements.
_ASIDE = r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>"


def strip_prefixes(body: Column | str) -> Column:
    """Remove namespace prefixes from element tags so elements match by local name."""
    return F.regexp_replace(_col(body), _PREFIX, "$1")


def is_one_element(body: Column | str) -> Column:
    """Whether a text that starts with an element has nothing but comments after it."""
    tags = F.trim(F.regexp_replace(F.regexp_replace(_col(body), _ASIDE, ""), r"\s+", " "))
    root = F.regexp_extract(tags, r"^<([^\s/>]+)", 1)
    last = F.regexp_extract(tags, r"</([^\s>]+) ?>$", 1)
    closed = F.regexp_count(tags, F.concat(F.lit(r"</\Q"), root, F.lit(r"\E ?>")))
    # An element may hold others of its own name; only then are its children counted.
    inside = F.from_xml(F.concat(F.lit("<all>"), strip_prefixes(tags), F.lit("</all>")), "Envelope array<string>", {"mode": "PERMISSIVE"})
    return tags.rlike(r"^<[^<>]*/>$") | ((root == last) & ((closed == 1) | (F.size(inside.getField("Envelope")) == 1)))


def parse_envelope(body: Column | str) -> Column:
    """Struct with well_formed, root (local name) and targets (array of SellerId/MonthlyTarget text)."""
    stripped = strip_prefixes(body)
    parsed = F.from_xml(
        stripped,
        TARGET_SCHEMA,
        {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": CORRUPT},
    )
    # Without their prefixes, tags may match that don't.
    whole = F.from_xml(_col(body), f"_none string, {CORRUPT} string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    well_formed = _col(body).isNotNull() & parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & whole.getField(CORRUPT).isNull() & is_one_element(body)
    root = F.regexp_extract(F.regexp_replace(stripped, _COMMENT, ""), _ROOT, 1)
    targets = parsed.getField("Body").getField("GetSalesTargetsResponse").getField("Target")
    return F.struct(
        well_formed.alias("well_formed"),
        root.alias("root"),
        F.when(well_formed & (root == F.lit("Envelope")), targets).alias("targets"),
    )


def response_label(http_status: Column | str, body: Column | str, envelope: Column) -> Column:
    """Usability label of a SOAP poll response, first match wins."""
    status = _col(http_status)
    n = F.coalesce(F.size(envelope.getField("targets")), F.lit(0))
    return (
        F.when((status < 200) | (status > 299), F.lit("http_error"))
        .when(_col(body).isNull(), F.lit("null"))
        .when(~envelope.getField("well_formed"), F.lit("malformed"))
        .when(n <= 0, F.lit("no_targets"))
        .otherwise(F.lit("ok"))
    )


def trim_space(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def parse_target_value(text: Column | str) -> Column:
    """Trimmed MonthlyTarget text as a double: 'NaN' gives NaN; missing, empty or unparsable give null."""
    t = trim_space(text)
    return F.when(t == F.lit("NaN"), F.lit(float("nan"))).otherwise(decimal_text_to_double(t))


# ---------------------------------------------------------------- CSV drops

# Split on commas outside double quotes. Nothing is tried twice, so a line may hold any number of quotes.
_CSV_SPLIT = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
CSV_SALE_FIELDS = ("sale_id", "seller_id", "city_id", "sale_amount")


def csv_lines(content: Column | str) -> Column:
    """Non-empty lines of a file's text, LF or CRLF ends; a final newline adds no line."""
    lines = F.transform(F.split(_col(content), "\n", -1), lambda l: F.regexp_replace(l, "\r$", ""))
    return F.filter(lines, lambda l: l != F.lit(""))


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line, surrounding double quotes removed."""
    return F.transform(F.split(line, _CSV_SPLIT, -1), lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The field bound to a header name; null when the column or the field is missing or empty."""
    pos = F.array_position(header, F.lit(name))
    value = F.when((pos > 0) & (pos <= F.size(fields)), F.try_element_at(fields, pos.cast("int")))
    return F.when(value != F.lit(""), value)


def line_is_bad(header: Column, line: Column) -> Column:
    """A data line is malformed when its field count differs from the header's or its amount is not a number."""
    def check(fields: Column) -> Column:
        amount = field_by_name(header, fields, "sale_amount")
        return (F.size(fields) != F.size(header)) | (amount.isNotNull() & ~amount.rlike(DECIMAL_NUMBER))

    return let(csv_fields(line), check)


def drop_header(lines: Column) -> Column:
    """Column names from a file's first line."""
    return F.when(F.size(lines) > 0, csv_fields(F.element_at(lines, 1)))


def drop_data(lines: Column) -> Column:
    """The data lines: every non-empty line after the header."""
    return F.when(F.size(lines) > 1, F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )


def count_bad_lines(header: Column, data: Column) -> Column:
    return F.size(F.filter(data, lambda l: line_is_bad(header, l)))


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to body(value) as a lambda variable.

    Binding through a one-element array keeps the optimizer from copying an
    expensive expression into every place that uses it (for example into a
    pushed-down filter or into a per-line lambda).
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def parse_drop(content: Column | str) -> Column:
    """Struct of header (names), data (lines after the header) and bad_lines for one dropped file."""
    return let(
        csv_lines(content),
        lambda lines: let(
            drop_header(lines),
            lambda header: let(
                drop_data(lines),
                lambda data: F.struct(
                    header.alias("header"), data.alias("data"), count_bad_lines(header, data).alias("bad_lines")
                ),
            ),
        ),
    )


def bind_fields(header: Column, line: Column, names) -> Column:
    """Struct of the named fields of one data line, split once."""
    return let(csv_fields(line), lambda fields: F.struct(*[field_by_name(header, fields, n).alias(n) for n in names]))
