"""Where replies depart from the declared observation schema."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gustline.schemas import OBSERVATION
from gustline.sources.tables import read_table

_MEMBERS, _ELEMENTS = "map<string,variant>", "array<variant>"


def declared_structs(schema: T.StructType, path: tuple = ()):
    """Yield ``(path, fields)`` of a schema's root and of every struct in it."""
    yield path, schema.fields
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            yield from declared_structs(field.dataType, (*path, field.name))


def json_type(value: Column) -> Column:
    """``string``, ``integer``, ``number`` (with a fraction or an exponent), ``boolean``, ``object``, ``array`` or ``null``."""
    name = F.schema_of_variant(value)
    # Whole numbers beyond 64 bits are held as decimals without a scale.
    whole = (name == "BIGINT") | name.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    return (F.when(name == "STRING", "string").when(whole, "integer").when(name == "BOOLEAN", "boolean")
            .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array")
            .when(name == "VOID", "null").otherwise("number"))


def _accepts(data_type: T.DataType, found: Column) -> Column:
    if isinstance(data_type, T.StructType):
        return found == "object"
    if isinstance(data_type, T.StringType):
        return found == "string"
    return found.isin("integer", "number") if isinstance(data_type, T.DoubleType) else found == "integer"


def _departures(reply: Column, path: tuple, fields: list) -> Column:
    """``path, json_type`` of the members that the struct at ``path`` holds but doesn't declare so."""
    members = F.map_entries(F.try_variant_get(reply, ".".join(["$", *path]), _MEMBERS))
    typed = F.transform(members, lambda m: F.struct(
        m["key"].alias("name"), F.when(m["value"].isNull(), "null").otherwise(json_type(m["value"])).alias("found")))

    def departs(member: Column) -> Column:
        fits = [(member["name"] == f.name) & ((member["found"] == "null") | _accepts(f.dataType, member["found"])) for f in fields]
        return ~reduce(Column.__or__, fits)

    undeclared = F.transform(F.filter(typed, departs), lambda m: F.struct(
        F.concat(F.lit("".join(f"{name}." for name in path)), m["name"]).alias("path"),
        F.when(m["found"] == "integer", "number").otherwise(m["found"]).alias("json_type")))
    return F.coalesce(undeclared, F.array().cast("array<struct<path:string,json_type:string>>"))


def schema_drift(replies: DataFrame, schema: T.StructType = OBSERVATION) -> DataFrame:
    """Each undeclared member, or declared one of another type, with the number of replies that have it.

    Replies are objects or root arrays of objects; other bodies play no part. Members of
    a departing member are not looked at, and a missing or null member doesn't depart.
    """
    parsed = replies.select(F.try_parse_json("body").alias("reply"))
    objects = F.filter(F.coalesce(F.try_variant_get("reply", "$", _ELEMENTS), F.array("reply")), lambda v: v.isNotNull())
    each = parsed.where(F.col("reply").isNotNull()).select(F.explode(F.array_distinct(F.flatten(
        F.transform(objects, lambda v: F.concat(*[_departures(v, *struct) for struct in declared_structs(schema)]))))).alias("member"))
    return each.groupBy("member.path", "member.json_type").agg(F.count("*").alias("n_replies"))


def run_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures of the recorded replies from the observation schema."""
    return schema_drift(read_table(spark, data_dir, "api_responses"))
