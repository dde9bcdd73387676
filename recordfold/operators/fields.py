"""Which fields dumped documents really have, without a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.operators.normalize import JSON_MEMBER, classify_lines, written_member

# The JSON type that the first character of a value tells; all others are numbers.
TYPES = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}


def _members(text: Column) -> Column:
    """The top-level members of a JSON object as structs of ``field`` and ``json_type``; of a repeated name the last."""
    names, values = (F.regexp_extract_all(text, F.lit(JSON_MEMBER), F.lit(group)) for group in (1, 2))
    # Escapes are resolved, so that two spellings of a name are one field.
    resolved = F.from_json(F.concat(F.lit("["), F.array_join(names, ","), F.lit("]")), "array<string>")
    kind = F.transform(values, lambda v: F.coalesce(*[F.when(v.startswith(c), F.lit(t)) for c, t in TYPES.items()], F.lit("number")))
    return F.arrays_zip(resolved.alias("field"), kind.alias("json_type"))


def field_inventory(lines: DataFrame) -> DataFrame:
    """Per dump file the fields of ``_source`` with their JSON types, how many lines have them, and the first one.

    Lines that aren't a JSON object with an object ``_source`` are skipped. A name that is repeated within
    one document counts once, by its last value. Values may be nested twelve levels deep.
    """
    documents = classify_lines(lines).where("status NOT IN ('blank', 'bad_json', 'no_source')")
    found = documents.select("file_name", "line_no", _members(written_member(F.col("line"), "_source")).alias("members"))
    names = F.reverse(F.col("members.field"))
    last = F.filter("members", lambda x, i: F.array_position(names, x["field"]) == F.size(names) - i)
    return (
        found.select("file_name", "line_no", F.explode(last).alias("of"))
        .groupBy("file_name", "of.field", "of.json_type")
        .agg(F.count("*").alias("n_docs"), F.min("line_no").alias("first_line_no"))
    )
