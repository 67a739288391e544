"""Read landed upstream responses: one JSON object each, holding the feed's rows
as an ordered array under an envelope key.

`response_entries` reads them from a table of bodies, which may be anything the
upstream sent, and sets aside what is not usable. The readers below it take
response files. Each file is parsed by one task (a JSON document is not splittable), so
large feeds are landed in parts named `part-<n>`; a row's `_ord` is
`n * 2**32 + position`, which keeps the upstream order across parts.
Snapshot ids come from a `snapshot_id=<id>` folder in the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from mdsync.functions.rows import bounded
from mdsync.functions.text import text
from mdsync.sources.schemas import CUSTOMER_FEED_TEXT, ITEM_FEED_TEXT

PART_STRIDE = 1 << 32

# Envelope keys of the upstream responses, by feed and dialect.
ITEM_ENVELOPES = {"A": "ItemsInfo", "B": "Articulos"}
CUSTOMER_ENVELOPES = {"A": "CustomersInfo", "B": "Customers"}

# Dialect B item fields and the names they are read as.
DIALECT_B_ITEM_FIELDS = {"IdArticulo": "IdItem", "Desc_Articulo": "Description",
                         "UndBase": "BaseUnit", "Bodega": "Warehouse", "Precio": "Price"}


def read_responses(spark: SparkSession, path: str, envelope: str, fields: list[str]
                   ) -> DataFrame:
    """Rows of the envelope array of every response file under `path`, with
    the named fields as text (a JSON number is read as its digits)."""
    row = StructType([StructField(f, StringType(), True) for f in fields])
    schema = StructType([StructField(envelope, ArrayType(row), True)])
    raw = spark.read.schema(schema).option("multiLine", True).json(path) \
        .withColumn("_file", F.input_file_name())
    part = F.coalesce(F.regexp_extract("_file", r"part-(\d+)", 1).try_cast("long"), F.lit(0))
    snapshot = F.regexp_extract("_file", r"snapshot_id=(\d+)", 1).try_cast("long")
    rows = raw.select(snapshot.alias("snapshot_id"), part.alias("_part"),
                      F.posexplode(envelope).alias("_pos", "_row"))
    return rows.select("snapshot_id", (F.col("_part") * PART_STRIDE + F.col("_pos")).alias("_ord"),
                       *[F.col(f"_row.{f}").alias(f) for f in fields])


def read_item_responses(spark: SparkSession, path: str, dialect: str, setup_name: str
                        ) -> DataFrame:
    """Item responses of one setup as item feed rows; dialect B fields are
    renamed to the dialect A names."""
    if dialect == "A":
        fields = [f for f in ITEM_FEED_TEXT if f != "Clase"]
        rows = read_responses(spark, path, ITEM_ENVELOPES["A"], fields)
    else:
        renamed = {v: k for k, v in DIALECT_B_ITEM_FIELDS.items()}
        fields = [renamed.get(f, f) for f in ITEM_FEED_TEXT if f in renamed or f in (
            "MulCant", "Categoria", "DescCat", "SubCategoria", "DescSubCat", "Clase")]
        rows = read_responses(spark, path, ITEM_ENVELOPES["B"], fields)
        for old, new in DIALECT_B_ITEM_FIELDS.items():
            rows = rows.withColumnRenamed(old, new)
    return rows.select("snapshot_id", F.lit(setup_name).alias("setup_name"),
                       F.current_timestamp().alias("landed_at"), "_ord",
                       *[F.col(f) if f in rows.columns else F.lit(None).cast("string").alias(f)
                         for f in ITEM_FEED_TEXT])


def read_customer_responses(spark: SparkSession, path: str, dialect: str, setup_name: str
                            ) -> DataFrame:
    rows = read_responses(spark, path, CUSTOMER_ENVELOPES[dialect], CUSTOMER_FEED_TEXT)
    return rows.select("snapshot_id", F.lit(setup_name).alias("setup_name"),
                       F.current_timestamp().alias("landed_at"), "_ord", *CUSTOMER_FEED_TEXT)


def response_entries(landed_response: DataFrame, setups: DataFrame, endpoint: str, envelopes: dict[str, str]) -> DataFrame:
    """The list entries of one endpoint's responses, for the given setups.

    A body is usable if it is exactly one JSON object with a list under the
    envelope key of its setup's dialect; others give one row with `is_list` false
    and their text in `content`. An entry has its place in the list, `_ord`, and
    its `fields` as a map of text, NULL if it is not an object. Copies of a
    response count once. Write the result before it is read more than once, as
    every reader would parse the bodies again.
    """
    dialects = bounded(setups.select("setup_name", "dialect"), setups)
    bodies = landed_response.where(F.col("endpoint") == endpoint).join(dialects, "setup_name") \
        .dropDuplicates(["response_id"])
    # Parsed as the only element of a list, a body with text after its object fails.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    only = F.size(F.try_variant_get("_listed", "$", "array<variant>")) == 1
    found = [F.when(only & (F.col("dialect") == dialect), F.try_variant_get("_listed", f"$[0].{envelope}", "array<variant>"))
             for dialect, envelope in envelopes.items()]
    opened = bodies.withColumn("_listed", listed).withColumn("_entries", F.coalesce(*found))
    is_list = F.col("_entries").isNotNull()
    return opened.select(
        "response_id", "setup_name", "landed_at", "dialect", is_list.alias("is_list"), F.when(~is_list, F.col("body")).alias("_body"),
        F.posexplode_outer("_entries").alias("_ord", "_entry")
    ).withColumn("fields", F.try_variant_get("_entry", "$", "map<string,string>")).select(
        "response_id", "setup_name", "landed_at", "dialect", "is_list", F.col("_ord").cast("bigint").alias("_ord"), "fields",
        F.when(F.col("fields").isNull(), F.coalesce("_body", F.to_json("_entry"))).alias("content"))


def feed_rows(entries: DataFrame, fields: list[str], renamed: dict[str, str] | None = None) -> DataFrame:
    """The objects among the entries as feed rows, keyed by their response's id as
    snapshot_id. `renamed` maps dialect B names to those of the fields."""
    names = {new: old for old, new in (renamed or {}).items()}

    def field(name: str) -> F.Column:
        own = F.col("fields").getItem(name)
        if name in names:
            own = F.when(F.col("dialect") == "B", F.col("fields").getItem(names[name])).otherwise(own)
        return text(own).alias(name)

    return entries.where(F.col("fields").isNotNull()).select(
        F.col("response_id").alias("snapshot_id"), "setup_name", "landed_at", "_ord", *map(field, fields))


def unusable_entries(entries: DataFrame) -> DataFrame:
    """What was set aside, with its response: bodies, and entries that are no objects."""
    reason = F.when(F.col("is_list"), F.lit("bad_entry")).otherwise(F.lit("bad_body"))
    return entries.where(F.col("fields").isNull() & ~(F.col("is_list") & F.col("_ord").isNull())).select(
        F.col("response_id").alias("snapshot_id"), "setup_name", "_ord", reason.alias("reason"), "content")
