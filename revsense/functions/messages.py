"""Column expressions for review messages on the topic.

A message is a UTF-8 JSON object with the keys ``Id``, ``ProductId``,
``UserId`` (strings), ``Score``, ``label`` (numbers) and ``clean_text``.

Decoding parses the payload once, natively, into a map of key to raw value
text: null unless the payload is one JSON object, a present key with a null
value for a JSON null, numbers as their JSON text, and the last value when a
key repeats.
A record is rejected with the first reason that applies:

* ``empty``      the payload is null
* ``malformed``  not JSON, or JSON that is not an object
* ``bad_label``  ``label`` present but null, not a number, NaN or infinite
* ``bad_score``  the same test for ``Score``

Accepted records get defaults for missing keys: '' for the text fields and
0.0 for the numbers.  Numeric strings such as "2" count as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsense.functions.labels import parse_finite

PAYLOAD_FIELDS = ("Id", "ProductId", "UserId", "Score", "label", "clean_text")

EMPTY, MALFORMED, BAD_LABEL, BAD_SCORE = "empty", "malformed", "bad_label", "bad_score"
ACCEPTED = "accepted"
OUTCOMES = (ACCEPTED, EMPTY, MALFORMED, BAD_LABEL, BAD_SCORE)

DECODED_FIELDS = ("review_id", "product_id", "user_id", "score", "label", "clean_text")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A text field that holds a number, at any depth.
_NUMBER_IN_TEXT_FIELD = r'"(Id|ProductId|UserId|clean_text)"[ \t\n\r]*:[ \t\n\r]*-?[0-9]'
# The next number that is the value of a key, and all before it.  Strings are passed over whole, so that
# nothing in them counts, and no character is looked at twice.
_NUMBER_VALUE = (r'(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?![ \t\n\r]*+-?[0-9]))*+:[ \t\n\r]*+)'
                 r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\n\r,}])')


def numbers_as_written(payload: Column | str) -> Column:
    """The payload with its numbers in quotes, behind a mark, if a text field holds one.

    The parser would turn the number 1.50 into the text 1.5.
    """
    raw = _col(payload)
    quoted = F.regexp_replace(raw, F.lit(_NUMBER_VALUE), F.lit('$1"\\\\u0001$2"'))
    return F.when(raw.rlike(_NUMBER_IN_TEXT_FIELD), quoted).otherwise(raw)


def without_marks(parsed: Column) -> Column:
    """The values of a payload whose numbers were marked, without marks; in nested values, without quotes too."""
    return F.transform_values(parsed, lambda _, value: F.ltrim(
        F.regexp_replace(value, r'"\\u0001([^"]+)"', "$1"), F.lit("\x01")))


def parsed_payload(payload: Column | str) -> Column:
    """The payload as a map of key to raw value text; null unless a JSON object.

    Numbers keep their JSON text, nested values their JSON, and a JSON null
    is a present key with a null value.
    """
    raw = _col(payload)
    # The parser stops at the end of the first value.  As the only element of an
    # array, that value must be followed by nothing but white space.
    one_object = raw.rlike(r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$")
    array = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    # The lambda binds the parsed array, so that it is parsed once.
    return F.get(F.transform(F.array(F.when(one_object, array)), lambda a: F.when(F.size(a) == 1, F.get(a, 0))), 0)


def _key_is(key: str):
    return lambda entry: entry["key"] == F.lit(key)


def payload_values(parsed: Column) -> Column:
    """Per message key: whether it is present and its last value (last key wins)."""
    entries = F.map_entries(parsed)
    fields = [parsed.isNotNull().alias("is_object")]
    for key in PAYLOAD_FIELDS:
        matches = F.filter(entries, _key_is(key))
        fields.append((F.size(matches) > 0).alias(f"has_{key}"))
        fields.append(F.try_element_at(matches, F.lit(-1)).getField("value").alias(key))
    return F.struct(*fields)


def decode_values(payload: Column | str, values: Column) -> Column:
    """The decoded struct from the payload and its ``payload_values``."""
    raw = _col(payload)

    def bad(key: str) -> Column:
        return values.getField(f"has_{key}") & parse_finite(values.getField(key)).isNull()

    reason = (F.when(raw.isNull(), F.lit(EMPTY))
              .when(~values.getField("is_object"), F.lit(MALFORMED))
              .when(bad("label"), F.lit(BAD_LABEL))
              .when(bad("Score"), F.lit(BAD_SCORE)))
    ok = reason.isNull()

    def text(key: str) -> Column:
        return F.when(ok, F.coalesce(values.getField(key), F.lit("")))

    def number(key: str) -> Column:
        return F.when(ok, F.coalesce(parse_finite(values.getField(key)), F.lit(0.0)))

    return F.struct(
        reason.alias("reason"),
        text("Id").alias("review_id"),
        text("ProductId").alias("product_id"),
        text("UserId").alias("user_id"),
        number("Score").alias("score"),
        number("label").alias("label"),
        text("clean_text").alias("clean_text"))


def decode_column(df, payload_col: str = "payload", out_col: str = "_m"):
    """Add the decoded struct: reason (null when accepted) and the six decoded fields.

    The parse, the per-key values and the fields are separate projections so that the
    JSON parser runs once per record however many fields read from it.
    """
    parsed = df.withColumn("_json", numbers_as_written(payload_col)).withColumn("_parsed", parsed_payload("_json"))
    marked = F.when(F.col("_json") != F.col(payload_col), without_marks(F.col("_parsed"))).otherwise(F.col("_parsed"))
    values = parsed.withColumn("_parsed", marked).withColumn("_values", payload_values(F.col("_parsed")))
    return values.withColumn(out_col, decode_values(payload_col, F.col("_values"))).drop("_json", "_parsed", "_values")


def outcome(reason: Column | str) -> Column:
    """'accepted' for a null reason, else the reason."""
    return F.coalesce(_col(reason), F.lit(ACCEPTED))


def encode_message(review_id: Column, product_id: Column, user_id: Column, score: Column,
                   label: Column, clean_text: Column) -> Column:
    """The JSON text of one message, with exactly the six keys."""
    return F.to_json(F.struct(
        review_id.cast("string").alias("Id"),
        F.coalesce(product_id.cast("string"), F.lit("")).alias("ProductId"),
        F.coalesce(user_id.cast("string"), F.lit("")).alias("UserId"),
        score.cast("double").alias("Score"),
        label.cast("double").alias("label"),
        F.coalesce(clean_text.cast("string"), F.lit("")).alias("clean_text")))
