"""The daily run: dimensions, then facts, then the ledger, then retention.

`plan_daily_update` builds every output of one run as lazy DataFrames over the landing inputs
and the warehouse's current state; `run_daily_update` writes them in an order that makes any
stop harmless.  Facts are appended before the ledger records their files, and every append is
insert-if-absent (facts by key, dimensions and quarantine by file and line, the ledger by
name), so rerunning after a stop anywhere appends nothing twice and loses nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators import dimensions as dims
from feedyard.operators import facts
from feedyard.operators.files import classify_files, unrecorded, with_file_date
from feedyard.operators.joins import bounded_broadcast
from feedyard.plans.dimensions import append_dimensions
from feedyard.plans.files import AS_OF, RETENTION_DAYS, expired_files, pending_files
from feedyard.schemas import CONVERSION, RICH, STANDARD
from feedyard.session import ensure_checkpoint_dir, staged
from feedyard.sources.archives import archive_lines, refused_files, whole_archives
from feedyard.sources.keys import StoredKeys
from feedyard.sources.landing import list_landing, read_archives, read_feed_files
from feedyard.sources.tables import FeedTables
from feedyard.sources.warehouse import Warehouse, scratch_warehouse
from feedyard.sources.zips import read_zip_lines

RUN_TS = dt.datetime(2027, 1, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
EVENT_KINDS = ("Standard", "Rich", "Conversion")
# Tasks a core that the pending lines are dealt to.
TASKS_PER_CORE = 4


@dataclass
class Landing:
    """What the landing folder holds: its listing, the text of its plain files and its zips."""

    files: DataFrame  # path, file_name, length, modified
    feed_lines: DataFrame  # file_name, line_no, line (plain event files)
    match_lines: DataFrame  # file_name, line_no, line (dimension files)
    archives: DataFrame  # archive_name, and content unless `zip_lines` is given
    zip_lines: DataFrame | None = None  # lines of the archives' members, read from storage member by member

    def unpacked(self, wanted: DataFrame) -> DataFrame:
        """Lines of the members of the `wanted` (archive_name, ...) archives, with errors."""
        if self.zip_lines is None:
            return archive_lines(wanted)
        return self.zip_lines.join(wanted.select("archive_name"), "archive_name", "left_semi")

    @classmethod
    def from_tables(cls, t: FeedTables) -> "Landing":
        return cls(t.landing_files, t.feed_lines, t.match_lines, t.feed_archives)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, ledger: DataFrame | None = None, by_member: bool = True
    ) -> "Landing":
        """A landing folder on storage: plain feed files, dimension files and zips side by side.

        Event files and zips that `ledger` (filename) holds are listed but not read.  Dimension files
        are always read, since new events are routed by the advertisers of earlier ones too.  Archives are
        read member by member; `by_member=False` has Spark fetch them whole, for storage PyArrow cannot open.
        """
        files = classify_files(list_landing(spark, folder)).filter(F.col("kind").isNotNull() & (F.col("length") > 0))
        files = files.select("path", "file_name", (F.col("file_name").endswith("zip")).alias("zip"), "kind")
        if ledger is not None:
            dimension = (F.col("kind") == "Match") & ~F.col("zip")
            files = files.filter(dimension).unionByName(unrecorded(files.filter(~dimension), ledger))
        # one path per file to read: the reader needs the list itself
        found = files.select("path", "zip").collect()
        text, zips = [r["path"] for r in found if not r["zip"]], [r["path"] for r in found if r["zip"]]
        empty_lines = spark.createDataFrame([], "file_name string, line_no bigint, line string")
        lines = read_feed_files(spark, text) if text else empty_lines
        zip_lines = None
        if not zips:
            archives = spark.createDataFrame([], "archive_name string, content binary")
        elif by_member:
            archives = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in zips], "archive_name string")
            zip_lines = read_zip_lines(spark, zips)
        else:
            archives = read_archives(spark, zips)
        is_match = F.col("file_name").contains("Match")
        return cls(list_landing(spark, folder), lines.filter(~is_match), lines.filter(is_match), archives, zip_lines)


class DailyPlan:
    """All outputs of one run as lazy DataFrames over the landing inputs and the warehouse.

    The file-level outputs (which names the run records) are built at once; the row-level
    outputs (dimension rows, facts, quarantine) are built when first asked for, so a caller that
    wants only the run's records pays for no parsing.  With `stage`, unpacked archives and
    parsed feed lines are written once to the shared checkpoint folder, cutting their lineage,
    and every output reads them there.
    """

    def __init__(self, landing: Landing, wh: Warehouse, as_of: dt.date, days: int, stage: bool):
        self.landing, self.wh, self.as_of, self.days, self.stage = landing, wh, as_of, days, stage
        if stage:
            ensure_checkpoint_dir(wh.spark)
        ledger = wh.ledger()
        pending = pending_files(landing.files, ledger).filter(F.col("length") > 0)
        names = self._settled(pending.select("file_name", "kind"))

        # zip deliveries: members of readable pending archives, minus members already recorded
        zips = landing.archives.join(
            names.filter(F.col("file_name").endswith("zip")).select(
                F.col("file_name").alias("archive_name"), F.col("kind").alias("archive_kind")
            ),
            "archive_name",
        )
        unpacked = landing.unpacked(zips.drop("archive_kind"))
        if stage:
            unpacked = staged(unpacked)  # each zip is opened once per run
        self.refused = refused_files(unpacked)
        unpacked, self.bad_archives = whole_archives(unpacked)
        plain = names.filter(~F.col("file_name").endswith("zip"))
        lines = unpacked.filter(F.col("error").isNull() & F.col("member_name").isNotNull())
        # one member for each base name: a plain file of that name goes first, then the first archive
        chosen = unrecorded(lines.select("archive_name", "member_name"), ledger, "member_name")
        chosen = chosen.groupBy("member_name").agg(F.min("archive_name").alias("archive_name"))
        chosen = chosen.join(plain, chosen["member_name"] == plain["file_name"], "left_anti")
        chosen = self._settled(chosen.join(zips.select("archive_name", "archive_kind"), "archive_name"))
        members = lines.join(chosen, ["archive_name", "member_name"])
        member_files = chosen.select(F.col("member_name").alias("file_name"), F.col("archive_kind").alias("kind"))
        # which delivered file each loaded file came in
        self.deliveries = plain.select("file_name", F.col("file_name").alias("delivered_in")).unionByName(
            chosen.select(F.col("member_name").alias("file_name"), F.col("archive_name").alias("delivered_in"))
        )
        member_lines = members.filter(F.col("line_no").isNotNull()).select(
            F.col("member_name").alias("file_name"), "line_no", "line", F.col("archive_kind").alias("feed_kind")
        )
        member_match = member_lines.filter(F.col("feed_kind") == "Match").drop("feed_kind")

        plain_events = plain.filter(F.col("kind").isin(*EVENT_KINDS)).select("file_name", F.col("kind").alias("feed_kind"))
        if stage:
            # lines are read in place, not sent to one task for each file
            plain_events = bounded_broadcast(plain_events, F.length("file_name"))
        event_lines = landing.feed_lines.join(plain_events, "file_name").select("file_name", "line_no", "line", "feed_kind")
        self.event_lines = event_lines.unionByName(member_lines.filter(F.col("feed_kind").isin(*EVENT_KINDS)))
        if stage:
            # pending files lie side by side, in few of the tasks that read the folder; parsing needs them all
            tasks = TASKS_PER_CORE * wh.spark.sparkContext.defaultParallelism
            self.event_lines = staged(self.event_lines.repartition(tasks))
        pending_match = landing.match_lines.join(plain.filter(F.col("kind") == "Match").select("file_name"), "file_name", "left_semi")
        self.pending_match = pending_match.unionByName(member_match)
        # the run's own dimension snapshots take part in routing
        self.all_match = landing.match_lines.unionByName(member_match)

        # the ledger rows this run adds
        refused = dims.rejected_match_files(self.pending_match).select("file_name")
        plain_files = self.event_lines.select("file_name", F.col("feed_kind").alias("kind")).distinct()
        event_files = plain_files.unionByName(member_files.filter(F.col("kind").isin(*EVENT_KINDS))).select(
            "file_name", "kind", F.lit("loaded").alias("status")
        )
        match_names = self.pending_match.select("file_name").unionByName(member_files.filter("kind = 'Match'").select("file_name"))
        match_files = match_names.distinct().withColumn("kind", F.lit("Match")).join(
            refused.withColumn("__refused", F.lit(True)), "file_name", "left"
        ).select("file_name", "kind", F.when(F.col("__refused"), "rejected").otherwise("loaded").alias("status"))
        good_archives = (
            zips.select("archive_name", "archive_kind")
            .join(self.bad_archives.select("archive_name").distinct(), "archive_name", "left_anti")
            .select(F.col("archive_name").alias("file_name"), F.col("archive_kind").alias("kind"), F.lit("loaded").alias("status"))
        )
        records = event_files.unionByName(match_files).unionByName(good_archives)
        records = unrecorded(records, ledger).dropDuplicates(["file_name"])
        self.records = records.select(F.col("file_name").alias("filename"), "kind", "status")

        self.keep_from = as_of - dt.timedelta(days=days + 1)
        self.expired_files = expired_files(landing.files, as_of, days)

    def _settled(self, files: DataFrame) -> DataFrame:
        """A table of file names that many outputs join; staged, so their plans do not repeat its own."""
        return files.checkpoint() if self.stage else files

    @cached_property
    def dimension_rows(self) -> DataFrame:
        rows = dims.match_rows_long(self.pending_match)
        return staged(rows) if self.stage else rows

    @cached_property
    def parsed(self) -> dict[str, DataFrame]:
        parsed = {k.name: facts.parsed_kind(self.event_lines, k) for k in (STANDARD, CONVERSION, RICH)}
        return {k: staged(p) for k, p in parsed.items()} if self.stage else parsed

    @cached_property
    def std_rows(self) -> DataFrame:
        amap = dims.advertiser_map(self.all_match)
        routed = facts.standard_rows(self.event_lines, amap, self.parsed["Standard"])
        return facts.new_standard_rows(routed, self.wh.facts("std_events"))

    @cached_property
    def conv_rows(self) -> DataFrame:
        rows = facts.kind_rows(self.event_lines, CONVERSION, self.parsed["Conversion"])
        return facts.new_keyed_rows(rows, StoredKeys(self.wh, "conv_events", CONVERSION).read(), CONVERSION)

    @cached_property
    def rich_rows(self) -> DataFrame:
        rows = facts.kind_rows(self.event_lines, RICH, self.parsed["Rich"])
        return facts.new_kind_rows(rows, self.wh.facts("rich_events"), RICH)

    @cached_property
    def rejects(self) -> DataFrame:
        return facts.all_rejects(self.event_lines, self.parsed)

    @cached_property
    def expired_days(self) -> DataFrame:
        std = self.wh.facts("std_events")
        old = std.filter(F.col("event_date") < F.lit(self.keep_from))
        return old.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def plan_daily_update(
    landing: Landing, wh: Warehouse, as_of: dt.date = AS_OF, days: int = RETENTION_DAYS, stage: bool = False
) -> DailyPlan:
    """All outputs of one daily run over `landing` and the warehouse, as a lazy DailyPlan."""
    return DailyPlan(landing, wh, as_of, days, stage)


PHASES = ("dimensions", "facts", "ledger", "retention")


def run_daily_update(
    spark: SparkSession,
    landing: Landing,
    wh: Warehouse,
    as_of: dt.date = AS_OF,
    run_ts: dt.datetime = RUN_TS,
    phases: tuple[str, ...] = PHASES,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Run the daily update into `wh`; returns the ledger rows recorded by this run.

    `phases` selects which steps run (all by default); running the remaining phases later, or
    the whole run again, completes the update without duplicates.
    """
    plan = plan_daily_update(landing, wh, as_of, days, stage=True)
    recorded = plan.records.withColumn("ts", F.lit(run_ts))
    if "dimensions" in phases:
        append_dimensions(wh, plan.dimension_rows)
    if "facts" in phases:
        conversions = staged(plan.conv_rows)
        wh.append("conv_events", conversions.drop("file_name", "line_no"))
        StoredKeys(wh, "conv_events", CONVERSION).append(conversions)
        wh.append("rich_events", plan.rich_rows.drop("file_name", "line_no"))
        wh.append("std_events", plan.std_rows.drop("file_name", "line_no"))
        wh.append_source_lines("rejects", plan.rejects, plan.deliveries)
        wh.append_file_list("refused_files", plan.refused)
    if "ledger" in phases:
        # the records were planned against the ledger before this run; fix them before writing
        ensure_checkpoint_dir(spark)
        recorded = recorded.checkpoint()
        wh.append("processed_files", recorded.select("filename", "ts", "kind", "status"))
    if "retention" in phases:
        wh.mark_retention("std_events", plan.keep_from, as_of)
        wh.append_file_list("expired_files", plan.expired_files)
    return recorded.select("filename", "kind", "status")


def daily_update(spark: SparkSession, folder: str) -> DataFrame:
    """Run one daily update over the folder's landing tables; the names it records, with kind and status."""
    t = FeedTables(spark, folder)
    return run_daily_update(spark, Landing.from_tables(t), scratch_warehouse(spark, t))


def advertiser_days(wh: Warehouse, amap: DataFrame) -> DataFrame:
    """Impressions, clicks, interactions, conversions and revenue of each advertiser and day in the warehouse.

    Each fact table is counted by advertiser and day before the three are put together.
    """
    counts = ["impressions", "clicks", "interactions", "conversions"]

    def daily(table: str, time: str, **measures) -> DataFrame:
        rows = wh.facts(table).groupBy("AdvertiserID", F.to_date(time).alias("day"))
        return rows.agg(*(m.alias(name) for name, m in measures.items()))

    std = daily(
        "std_events", "EventDate", impressions=F.count_if(F.col("EventTypeID") == 1), clicks=F.count_if(F.col("EventTypeID") == 2)
    )
    rich = daily("rich_events", "InteractionDate", interactions=F.count(F.lit(1)))
    conv = daily("conv_events", "ConversionDate", conversions=F.count(F.lit(1)), revenue=F.sum("Revenue"))
    parts = std.unionByName(rich, allowMissingColumns=True).unionByName(conv, allowMissingColumns=True)
    days = parts.groupBy("AdvertiserID", "day").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.sum("revenue").cast("decimal(29,4)").alias("revenue")
    )
    return days.join(amap.select("AdvertiserID", "AdvertiserName"), "AdvertiserID", "left").select(
        "AdvertiserID", "day", "AdvertiserName", *counts, "revenue"
    )


def update_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """The morning job: run the daily update, then report each advertiser's days from the warehouse it leaves."""
    t = FeedTables(spark, folder)
    wh = scratch_warehouse(spark, t)
    run_daily_update(spark, Landing.from_tables(t), wh)
    return advertiser_days(wh, dims.advertiser_map(t.match_lines))


def record_processed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after one daily run: existing rows unchanged plus this run's names at the run time."""
    t = FeedTables(spark, folder)
    wh = scratch_warehouse(spark, t)
    run_daily_update(spark, Landing.from_tables(t), wh)
    return wh.ledger().select("filename", "ts")


def late_row_backfill_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery date, the earlier Standard days that its load adds rows to.

    Tells which downstream day reports to compute again.  Deliveries load in the order of their dates, undated
    ones last; an event counts for the first delivery that has it, unless it is already stored.  `rows_before` is
    what the day held just before that delivery.
    """
    t = FeedTables(spark, folder)
    plan = plan_daily_update(Landing.from_tables(t), _scratch_free_warehouse(spark, t), stage=True)
    dates = with_file_date(plan.deliveries.withColumnRenamed("delivered_in", "path").selectExpr("file_name AS name", "path AS file_name"))
    dates = dates.select(F.col("name").alias("file_name"), F.col("file_date").alias("run_date"))
    routed = facts.standard_rows(plan.event_lines, dims.advertiser_map(plan.all_match)).join(dates, "file_name")
    # the first delivery of an event is the one with the lowest date, undated after all dated ones
    keys = [k.alias(f"k{i}") for i, k in enumerate(facts.key_columns(STANDARD))]
    order = F.struct(F.col("run_date").isNull(), "run_date", "file_name", "line_no")
    first = routed.groupBy("event_date", *keys).agg(F.min(order).alias("first"))
    stored = t.std_events.select("event_date", *keys).distinct()
    new = first.join(stored, ["event_date", *(f"k{i}" for i in range(len(keys)))], "left_anti")
    added = new.groupBy(F.col("first.run_date").alias("run_date"), "event_date").agg(F.count("*").alias("new_rows"))
    held = t.std_events.groupBy("event_date").agg(F.count("*").alias("held"))
    earlier = Window.partitionBy("event_date").orderBy(F.asc_nulls_last("run_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = added.withColumn("earlier", F.coalesce(F.sum("new_rows").over(earlier), F.lit(0))).join(held, "event_date", "left")
    days = days.filter("run_date IS NULL OR event_date < run_date")
    return days.select("run_date", "event_date", "new_rows", (F.coalesce("held", F.lit(0)) + F.col("earlier")).alias("rows_before"))


def _scratch_free_warehouse(spark: SparkSession, t: FeedTables) -> Warehouse:
    """A warehouse view of the folder's stored tables alone (its own root holds nothing)."""
    return Warehouse(spark, t.folder + "/__no_appends__", seed=t)
