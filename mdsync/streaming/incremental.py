"""Incremental item sync: apply each landed item snapshot once, oldest first.

The item feed is read as a file stream. Every micro-batch is staged under
its batch id (so a replayed batch overwrites itself), then every snapshot
that is closed and not yet applied is run through the item sync against
the tables as the earlier snapshots left them, and the result is written
as a new table version. A progress table records applied snapshots, which
makes restarts harmless. State lives in the written tables, so the stream
needs no state store.

A snapshot is closed once rows have landed `allowed_lateness` past its own
last landing; when the stream is drained, `finish=True` closes the rest.
Rows that land for a snapshot already applied, or for one older than that,
are not dropped: the progress rolls back to the version before it, and that
snapshot and the later ones are applied again, in order, so the final tables
always count every row with its own snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mdsync.functions.rows import bounded
from mdsync.operators import items as I
from mdsync.operators import prices as P
from mdsync.operators import setups as S
from mdsync.plans.items import item_sync
from mdsync.plans.ordered import prices_after
from mdsync.plans.runs import DEFAULT_USER
from mdsync.sources.schemas import SCHEMAS

STATE_TABLES = ["item_master", "item_price", "item_child", "master_row"]
APPEND_ONLY = ["item_master", "item_child", "master_row"]
# Append-only tables are compacted into full copies every this many snapshots.
COMPACT_EVERY = 16
# `written` is the generation that wrote the snapshot's version, `lists` are the
# price lists that it changed.
PROGRESS = "snapshot_id bigint, generation int, batch bigint, written int, lists array<string>"
LANDINGS = "snapshot_id bigint, landed_at timestamp, batch bigint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class VersionedItemTables:
    """Item tables as a chain of versions, one per applied snapshot.

    Append-only tables are the stored table plus one added part per
    snapshot. Of the price table, which is updated in place, a snapshot
    rewrites only the price lists that it changes.
    """

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark = spark
        self.root = root
        self.base = base

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    def _progress(self):
        if not _exists(self.spark, self.progress_path):
            return []
        return self.spark.read.schema(PROGRESS).parquet(self.progress_path).collect()

    def generation(self) -> int:
        rows = self._progress()
        return max((r.generation for r in rows), default=0)

    def current(self) -> dict:
        """The progress row of each snapshot applied in the current generation."""
        rows = self._progress()
        current = max((r.generation for r in rows), default=0)
        return {r.snapshot_id: r for r in rows
                if r.generation == current and r.snapshot_id is not None}

    def applied_batches(self) -> dict[int, int]:
        """Each applied snapshot with the last micro-batch whose rows were counted in it."""
        return {sid: row.batch for sid, row in self.current().items()}

    def applied(self) -> list[int]:
        """Snapshots applied in the current generation, oldest first."""
        return sorted(self.current())

    def roll_back_to(self, keep: list[int]) -> None:
        """Start a new generation holding only `keep`: later snapshots will be
        applied again on top of the version `keep` left."""
        generation = self.generation() + 1
        # A row with no snapshot marks a generation that keeps nothing.
        held = self.current()
        rows = [(sid, generation, held[sid].batch, held[sid].written, held[sid].lists) for sid in keep] \
            or [(None, generation, None, None, None)]
        self.spark.createDataFrame(rows, PROGRESS).coalesce(1) \
            .write.mode("append").parquet(self.progress_path)

    def full_copy(self, sid: int, written: int) -> str:
        """Where full copies at a snapshot lie. A replay writes its version anew, under
        another generation; copies older than the replay stay valid."""
        return f"{self.root}/versions/{sid}/full-{written}"

    def tables(self, applied: list[int]) -> dict[str, DataFrame]:
        """The tables after `applied`: the newest full copy at or before the
        last applied snapshot, plus the parts added after it; and each price list
        as the last snapshot that changed it left it."""
        start, out = 0, dict(self.base)
        progress = self.current()
        for i in range(len(applied) - 1, -1, -1):
            full = self.full_copy(applied[i], progress[applied[i]].written)
            if _exists(self.spark, full):
                out = {name: self.spark.read.schema(SCHEMAS[name]).parquet(f"{full}/{name}")
                       for name in APPEND_ONLY}
                start = i + 1
                break
        for name in APPEND_ONLY:
            df = out[name]
            for sid in applied[start:]:
                part = f"{self.root}/versions/{sid}/{name}"
                df = df.unionByName(self.spark.read.schema(SCHEMAS[name]).parquet(part))
            out[name] = df
        newest: dict[str, int] = {}
        for sid in applied:
            newest |= dict.fromkeys(progress[sid].lists, sid)
        prices = self.base["item_price"]
        prices = prices.where(~F.col("price_list").isin(*newest)) if newest else prices
        for sid in sorted(set(newest.values())):
            own = [name for name, last in newest.items() if last == sid]
            part = self.spark.read.schema(SCHEMAS["item_price"]).parquet(f"{self.root}/versions/{sid}/item_price")
            prices = prices.unionByName(part.where(F.col("price_list").isin(*own)))
        out["item_price"] = prices
        return out

    def compact(self, applied: list[int]) -> None:
        """Write full copies of the append-only tables at the last applied
        snapshot, so later versions stop growing a union of parts."""
        state = self.tables(applied)
        full = self.full_copy(applied[-1], self.current()[applied[-1]].written)
        for name in APPEND_ONLY:
            state[name].write.mode("overwrite").parquet(f"{full}/{name}")

    def write_version(self, sid: int, added: dict[str, DataFrame], item_price: DataFrame,
                      lists: list[str], log_row: DataFrame, batch: int) -> None:
        """Write what a snapshot adds and the price lists that it changes, then its log row."""
        generation = max(self.generation(), 1)
        base = f"{self.root}/versions/{sid}"
        for name, df in added.items():
            out = df.select(*SCHEMAS[name].fieldNames())
            if name == "master_row":
                # New units, groups, warehouses and lists: a handful of rows.
                out = out.coalesce(1)
            out.write.mode("overwrite").parquet(f"{base}/{name}")
        if lists:
            item_price.where(F.col("price_list").isin(*lists)).select(*SCHEMAS["item_price"].fieldNames()) \
                .write.mode("overwrite").partitionBy("price_list").parquet(f"{base}/item_price")
        # One folder for each application: a restart replaces its log row, a replay adds one.
        log_row.drop("snapshot_id").write.mode("overwrite") \
            .parquet(f"{self.root}/sync_log/generation={generation}/snapshot_id={sid}")
        # Progress is recorded last: a crash before this line replays the snapshot.
        self.spark.createDataFrame([(sid, generation, batch, generation, lists)], PROGRESS) \
            .write.mode("append").parquet(self.progress_path)


def _lit_ts(value: dt.datetime) -> F.Column:
    return F.lit(value).cast("timestamp")


def rows_added(ch: dict[str, DataFrame], as_of: dt.datetime) -> dict[str, DataFrame]:
    """An item sync's new rows as rows of the stored tables, by table."""
    ts = _lit_ts(as_of)
    items = ch["item"].select(*[c for c in SCHEMAS["item_master"].fieldNames()])
    none = F.lit(None).cast("string")

    def master(df: DataFrame, doctype: str, **cols) -> DataFrame:
        values = {"doctype": F.lit(doctype), "name": F.col("name"), "title": none,
                  "parent_name": none, "currency": none, "flag": F.lit(None).cast("boolean"),
                  "detail": none, "amount": F.lit(None).cast("decimal(21,9)"), "modified": ts}
        values.update(cols)
        return df.select(*[v.alias(k) for k, v in values.items()])

    masters = master(ch["uom"], "uom", title=F.col("uom_name")) \
        .unionByName(master(ch["item_group"], "item_group", title=F.col("item_group_name"),
                            parent_name=F.col("parent_item_group"), flag=F.col("is_group"))) \
        .unionByName(master(ch["warehouse"], "warehouse", title=F.col("warehouse_name"),
                            parent_name=F.col("parent_warehouse"), flag=F.col("is_group"),
                            detail=F.col("company"))) \
        .unionByName(master(ch["price_list"], "price_list", currency=F.col("currency"),
                            flag=F.col("enabled"), detail=F.lit("selling")))

    def child(df: DataFrame, parentfield: str, idx: F.Column, **cols) -> DataFrame:
        values = {"name": F.col("name"), "parent": F.col("parent"),
                  "parentfield": F.lit(parentfield), "idx": idx, "uom": none,
                  "conversion_factor": F.lit(None).cast("decimal(21,9)"), "attribute": none,
                  "code": none, "value": none, "code_id": none, "company": none,
                  "default_warehouse": none, "default_price_list": none}
        values.update(cols)
        return df.select(*[v.alias(k) for k, v in values.items()])

    children = child(ch["uom_conversion"], "uoms",
                     F.when(F.col("uom") == I.DEFAULT_UOM, F.lit(1)).otherwise(F.lit(2)),
                     uom=F.col("uom"), conversion_factor=F.col("conversion_factor")) \
        .unionByName(child(ch["item_attribute"], "item_attributes",
                           F.when(F.col("attribute") == "Categoria", F.lit(1)).otherwise(F.lit(2)),
                           attribute=F.col("attribute"), code=F.col("code"),
                           value=F.col("value"))) \
        .unionByName(child(ch["item_default"], "item_defaults", F.lit(1),
                           company=F.col("company"), default_warehouse=F.col("default_warehouse"),
                           default_price_list=F.col("default_price_list")))
    return {"item_master": items, "master_row": masters, "item_child": children}


def snapshot_outputs(feed: I.ItemFeed, state: dict[str, DataFrame], sync_setup: DataFrame,
                     as_of: dt.datetime, user: str = DEFAULT_USER):
    """The rows one snapshot adds to each item table, and the prices of its lists
    as it leaves them, with what became of each (`change`).

    One join with the stored prices gives the changes and the new table alike.
    """
    result = item_sync(feed, state["item_master"], state["item_price"], state["item_child"],
                       state["master_row"], sync_setup, as_of, user)
    lists = S.ensure_price_lists(sync_setup, state["master_row"])
    prices = prices_after(P.prices_in_lists(state["item_price"], lists), P.item_rates(feed, lists), as_of)
    return rows_added(result.changes, as_of), prices, result.cached


def apply_snapshot(spark: SparkSession, store: VersionedItemTables, rows: DataFrame, sid: int,
                   applied: list[int], sync_setup: DataFrame, as_of: dt.datetime,
                   batch: int) -> None:
    """Run the item sync for one snapshot against the version left by the
    `applied` snapshots and write the next version. `rows` holds the
    snapshot's staged rows, the last of them from micro-batch `batch`."""
    started = dt.datetime.now(dt.timezone.utc)
    state = store.tables(applied)
    feed = I.ItemFeed(rows, sync_setup).persist()
    added, prices, cached = snapshot_outputs(feed, state, sync_setup, as_of)
    # Keep them for the writes and the counts instead of recomputing the sync for each.
    added = {k: v.persist() for k, v in added.items()}
    prices = prices.persist()
    runs = feed.runs.select("snapshot_id", "setup_name", "dialect", "has_ids").collect()
    n_items = added["item_master"].count()
    changed = prices.where("change <> 'kept'").groupBy("price_list", "change").agg(F.count("*").alias("rows")).collect()
    n_in, n_up = (sum(r.rows for r in changed if r.change == kind) for kind in ("inserted", "updated"))
    lists = sorted({r.price_list for r in changed})
    finished = dt.datetime.now(dt.timezone.utc)
    log = spark.createDataFrame(
        [(r.snapshot_id, r.setup_name, "item" if r.dialect == "A" else "item_company",
          bool(r.has_ids), True, n_items, n_in, n_up, started, finished) for r in runs],
        "snapshot_id bigint, setup_name string, kind string, is_sync boolean, "
        "is_complete boolean, item_add bigint, item_price_add bigint, item_price_update bigint, "
        "sync_date timestamp, sync_finish timestamp")
    store.write_version(sid, added, prices, lists, log, batch)
    for df in [*added.values(), prices, *cached, feed.runs, feed.first]:
        df.unpersist()


def stage(spark: SparkSession, root: str, rows: DataFrame, batch_id: int) -> list[int]:
    """Keep a micro-batch's rows by snapshot, and when each snapshot last landed.
    Returns its snapshots."""
    target = f"{root}/staging/batch={batch_id}"
    rows.write.mode("overwrite").partitionBy("snapshot_id").parquet(target)
    landed = spark.read.schema(SCHEMAS["item_feed"]).parquet(target).groupBy("snapshot_id").agg(F.max("landed_at")).collect()
    spark.createDataFrame([(r[0], r[1], batch_id) for r in landed], LANDINGS).coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/landings/{batch_id}")
    return [r[0] for r in landed]


def closed_snapshots(landings: DataFrame, allowed_lateness: dt.timedelta, finish: bool
                     ) -> dict[int, int]:
    """Snapshots whose rows can no longer be late (all of them when finishing),
    oldest first, with the last micro-batch that brought rows of each."""
    per = landings.groupBy("snapshot_id").agg(F.max("landed_at").alias("_last"),
                                            F.max("batch").alias("batch")).collect()
    batches = {r.snapshot_id: r.batch for r in sorted(per)}
    ids = list(batches)
    if finish or not per:
        return batches
    cutoff = max(r[1] for r in per) - allowed_lateness
    last = {r[0]: r[1] for r in per}
    closed = []
    for sid in ids:
        # Only a prefix closes, so snapshots are always applied oldest first.
        if last[sid] > cutoff:
            break
        closed.append(sid)
    return {sid: batches[sid] for sid in closed}


def apply_closed(spark: SparkSession, store: VersionedItemTables, sync_setup: DataFrame,
                 as_of: dt.datetime, allowed_lateness: dt.timedelta, finish: bool,
                 compact_every: int = COMPACT_EVERY) -> list[int]:
    """Apply, oldest first, every closed snapshot not applied yet."""
    staging = f"{store.root}/staging"
    if not _exists(spark, staging):
        return []
    staged = spark.read.schema(T.StructType([*SCHEMAS["item_feed"], T.StructField("batch", T.LongType())])) \
        .option("basePath", staging).parquet(f"{staging}/*")
    applied = store.applied()
    closed = closed_snapshots(spark.read.schema(LANDINGS).parquet(f"{store.root}/landings/*"), allowed_lateness, finish)
    todo = [s for s in closed if s not in applied]
    for sid in todo:
        # Staging is partitioned by snapshot, so this filter prunes to its files.
        apply_snapshot(spark, store, staged.where(F.col("snapshot_id") == sid).drop("batch"), sid,
                       applied, sync_setup, as_of, closed[sid])
        applied = applied + [sid]
        if len(applied) % compact_every == 0:
            store.compact(applied)
    return todo


def incremental_item_sync(spark: SparkSession, feed_path: str, base: dict[str, DataFrame],
                          sync_setup: DataFrame, root: str, as_of: dt.datetime,
                          allowed_lateness: dt.timedelta = dt.timedelta(days=7),
                          finish: bool = True) -> DataFrame:
    """Drain the landed item feed at `feed_path` into versioned item tables
    under `root`; return the price table of the latest version. Snapshots of
    inactive setups are left out.

    `root` also holds the stream checkpoint, so running again after a stop
    continues where it left off and adds nothing already applied.
    """
    store = VersionedItemTables(spark, root, base)

    active = bounded(sync_setup.where("is_active").select("setup_name"), sync_setup)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landed = stage(spark, root, batch.join(active, "setup_name", "left_semi"), batch_id)
        applied = store.applied_batches()
        # Rows of a snapshot that is applied, or older than one that is: replay it
        # and every later one. A batch that runs again after a stop changes nothing
        # in the snapshots that already count its rows.
        late = [sid for sid in landed if applied and sid <= max(applied)
                and applied.get(sid, -1) < batch_id]
        if late:
            store.roll_back_to([sid for sid in sorted(applied) if sid < min(late)])
        apply_closed(spark, store, sync_setup, as_of, allowed_lateness, finish=False)

    stream = spark.readStream.schema(SCHEMAS["item_feed"]).parquet(feed_path)
    query = stream.writeStream.foreachBatch(on_batch) \
        .option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    if finish:
        apply_closed(spark, store, sync_setup, as_of, allowed_lateness, finish=True)
    return store.tables(store.applied())["item_price"]
