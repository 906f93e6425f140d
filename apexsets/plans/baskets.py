"""Queries over the current baskets of the keyed feed.

Every public function takes ``(spark, data_dir)``, reads the tables under
``data_dir`` and returns a DataFrame.  The current, parsed baskets are built
once per query and stored as a compressed table, because most queries
read them in several branches (sets, rows, users).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.itemsets import (
    fingerprint as fingerprint_of,
    itemset_text,
    line_status,
    parse_items,
    spelling,
    STATUS_EMPTY,
    STATUS_VALID,
    utc_date,
)
from ..operators.containment import containment_join, covered_sids, maximal_set_table, set_table
from ..operators.maximal import maximal_sets as maximal_of, strict_superset_pairs
from ..session import stored as stable
from ..sources.feed import canonical_rows, current_baskets, quarantine, read_feed, read_table


class Baskets:
    """Current baskets of one feed with their parsed sets, built lazily once.

    ``keep`` names the columns of the feed that a query needs besides the sets.
    """

    def __init__(self, spark: SparkSession, data_dir: str,
                 keep: Sequence[str] = ("id", "line", "user_id", "channel", "event_ts")):
        self.spark = spark
        self.data_dir = data_dir
        self.keep = list(keep)
        self._rows = None
        self._maximal = None

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir)

    def current(self) -> DataFrame:
        return current_baskets(self.feed())

    def parsed(self) -> DataFrame:
        """Current baskets with a valid line: the columns of ``keep``, ``items, n, itemset``
        and, with ``event_ts``, ``event_date`` (computed on use)."""
        rows = canonical_rows(current_baskets(self.feed(), self.keep), self.keep)
        return rows.withColumn("event_date", utc_date("event_ts")) if "event_ts" in self.keep else rows

    def rows(self) -> DataFrame:
        """:meth:`parsed`, stored once for queries that read it in
        several branches.  The canonical text is not stored, since it follows
        from the items."""
        if self._rows is None:
            self._rows = stable(self.parsed().drop("itemset")).withColumn("itemset", itemset_text("items"))
        return self._rows

    def canonical(self) -> DataFrame:
        return self.parsed().select("id", "items", "n", "itemset")

    def maximal(self) -> DataFrame:
        """Distinct maximal sets ``(items, itemset, n)``, pinned once computed.

        They read the feed only once, so rows are not pinned for them; call
        :meth:`rows` first where a query needs both.
        """
        if self._maximal is None:
            found = stable(maximal_of(self.parsed() if self._rows is None else self._rows).select("items", "n"))
            self._maximal = found.select("items", itemset_text("items").alias("itemset"), "n")
        return self._maximal


# -- current baskets and parsing ---------------------------------------------

def current_baskets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per basket id, the latest arrival winning, with the
    number of distinct versions the id has had."""
    return Baskets(spark, data_dir).current()


def canonical_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current baskets parsed into sorted distinct item arrays, size and
    canonical text; unreadable lines are left out (see the quarantine)."""
    return Baskets(spark, data_dir).canonical()


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed rows, all versions, whose line is null, empty or invalid."""
    return quarantine(read_feed(spark, data_dir))


# -- the maximal result in its three duplicate modes ---------------------------

def maximal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct set among current baskets that no other current basket's
    set strictly contains, once, in canonical form."""
    return Baskets(spark, data_dir).maximal()


def _maximal_rows(b: Baskets) -> DataFrame:
    """Rows whose set is maximal, with their sets.

    A hash of the set finds them first, so that only those rows travel with
    their set and its text; sets of equal hash are then told apart.
    """
    key = F.xxhash64("items").alias("key")
    likely = b.rows().select(*b.keep, key).join(b.maximal().select(key), "key", "left_semi")
    return likely.select(*b.keep, itemset_text(parse_items("line")).alias("itemset")).join(b.maximal().select("itemset"), "itemset", "left_semi")


def maximal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current basket whose set is maximal, repeated sets kept, with its
    id and the line exactly as sent."""
    b = Baskets(spark, data_dir)
    return _maximal_rows(b).select("id", "line", "itemset")


def _maximal_lines(b: Baskets) -> DataFrame:
    return _maximal_rows(b).select(spelling("line").alias("line"), "itemset").distinct()


def maximal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct spelling of a maximal set among current baskets: commas
    read as spaces and the ends trimmed, item order and spacing kept."""
    return _maximal_lines(Baskets(spark, data_dir, ["line"]))


def count_maximal(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row counting the input and the maximal result in its three modes."""
    b = Baskets(spark, data_dir)
    rows = b.rows()
    counts = (rows.select(F.lit("n_input").alias("k"), F.count(F.lit(1)).alias("v"))
              .unionByName(rows.select(F.lit("n_distinct").alias("k"), F.count_distinct("itemset").alias("v")))
              .unionByName(b.maximal().select(F.lit("n_sets").alias("k"), F.count(F.lit(1)).alias("v")))
              .unionByName(_maximal_lines(b).select(F.lit("n_lines").alias("k"), F.count(F.lit(1)).alias("v")))
              .unionByName(_maximal_rows(b).select(F.lit("n_rows").alias("k"), F.count(F.lit(1)).alias("v"))))
    names = ["n_input", "n_distinct", "n_sets", "n_lines", "n_rows"]
    return counts.agg(*[F.max(F.when(F.col("k") == k, F.col("v"))).cast("bigint").alias(k) for k in names])


# -- inverted index and suffix postings ---------------------------------------

def item_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: one row per item of each current basket, carrying the
    whole set as text and its size.

    A set's text recurs for each of its items, so the largest sets make up most
    of the table.  They come first in each partition: columnar files keep the
    first texts once, in a dictionary of limited size.
    """
    rows = Baskets(spark, data_dir, ["id"]).parsed().sortWithinPartitions(F.desc("n"))
    return rows.select(F.explode("items").alias("item"), "id", "itemset", "n")


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item: baskets and distinct sets holding it, and its share of baskets."""
    rows = Baskets(spark, data_dir).rows()
    total = rows.select(F.count(F.lit(1))).scalar()
    return (rows.select(F.explode("items").alias("item"), "itemset")
            .groupBy("item")
            .agg(F.count(F.lit(1)).alias("baskets"), F.count_distinct("itemset").alias("sets"))
            .select("item", "baskets", "sets", (F.col("baskets") / total).cast("double").alias("share")))


def suffix_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item of each basket: the basket's larger items as canonical
    text ('' for its largest item) and the basket's size."""
    rows = Baskets(spark, data_dir).parsed()
    return (rows.select("id", "n", "items", F.posexplode("items").alias("pos", "item"))
            .select("item", "id",
                    itemset_text(F.slice("items", F.col("pos") + 2, F.greatest(F.col("n") - F.col("pos") - 1, F.lit(0)).cast("int"))).alias("suffix"),
                    "n"))


def maximal_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the maximal sets among the sets that hold it.

    Every superset of a set holding an item holds that item too, so these are
    exactly the overall maximal sets paired with each of their items.
    """
    m = Baskets(spark, data_dir).maximal()
    return m.select(F.explode("items").alias("item"), "itemset", "n")


# -- containment between baskets -----------------------------------------------

def containment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordered pair of current baskets whose first set is a strict
    subset of the second's."""
    rows = Baskets(spark, data_dir).rows()
    sets = set_table(rows)
    pairs = containment_join(sets, sets, strict=True)
    ids = stable(_with_set_id(rows, sets).select("id", "sid"))
    sub = ids.select(F.col("id").alias("sub_id"), F.col("sid").alias("sub_sid"))
    sup = ids.select(F.col("id").alias("super_id"), F.col("sid").alias("super_sid"))
    return pairs.join(sub, "sub_sid").join(sup, "super_sid").select("sub_id", "super_id")


def _with_set_id(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows with the id of their set, so that pairs of sets need not carry the sets themselves."""
    return rows.join(sets.select("sid", "items"), "items")


def dominated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-maximal current basket with the number of distinct sets that
    strictly contain it."""
    rows = Baskets(spark, data_dir, ["id"]).rows()
    sets = set_table(rows)
    counts = (containment_join(sets, sets, strict=True).groupBy(F.col("sub_sid").alias("sid"))
              .agg(F.count(F.lit(1)).alias("n_supersets")))
    return (_with_set_id(rows, sets).join(counts, "sid")
            .select("id", "itemset", F.col("n_supersets").cast("bigint")))


def _ordered_maximal(b: Baskets) -> DataFrame:
    """Maximal sets with ids that fall with size and then element-wise order."""
    ordered = b.maximal().select("items").orderBy(F.size("items").desc(), F.desc("items"))
    return set_table(stable(ordered.withColumn("sid", F.monotonically_increasing_id())), key="sid")


def row_to_maximal(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every current basket: how many maximal sets contain it and the
    smallest one (fewest items, then element-wise first).

    Baskets are looked up by themselves, so they need not be joined to their sets.
    """
    b = Baskets(spark, data_dir, ["id"])
    rows = b.rows()
    maximal = _ordered_maximal(b)
    per_row = (containment_join(set_table(rows, key="id"), maximal, strict=False).groupBy(F.col("sub_sid").alias("id"))
               .agg(F.count(F.lit(1)).alias("n_maximal"), F.max("super_sid").alias("sid")))
    # The largest covers come first, as in the item postings.
    return (per_row.sortWithinPartitions("sid").join(maximal.select("sid", itemset_text("items").alias("cover")), "sid")
            .select("id", F.col("n_maximal").cast("bigint"), "cover"))


def maximal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each maximal set, how many current baskets and distinct users it covers.

    Baskets are looked up under their user's id, so that pairs name the user at once.
    """
    b = Baskets(spark, data_dir, ["user_id"])
    rows = b.rows()
    maximal = _ordered_maximal(b)
    known = containment_join(set_table(rows.where("user_id IS NOT NULL"), key="user_id"), maximal, strict=False)
    unknown = containment_join(set_table(rows.where("user_id IS NULL").withColumn("nobody", F.lit(0)), key="nobody"), maximal, strict=False)
    covered = (known.groupBy("super_sid", "sub_sid").agg(F.count(F.lit(1)).alias("baskets"))
               .groupBy("super_sid").agg(F.sum("baskets").alias("baskets"), F.count(F.lit(1)).alias("users"))
               .unionByName(unknown.groupBy("super_sid").agg(F.count(F.lit(1)).alias("baskets")).withColumn("users", F.lit(0).cast("bigint")))
               .groupBy(F.col("super_sid").alias("sid")).agg(F.sum("baskets").alias("covered_baskets"), F.sum("users").alias("covered_users")))
    return (covered.join(maximal, "sid")
            .select(itemset_text("items").alias("itemset"), "n", "covered_baskets", "covered_users"))


# -- profiles --------------------------------------------------------------------

def duplicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets held by two or more current baskets, with counts of baskets and spellings."""
    rows = Baskets(spark, data_dir).parsed()
    return (rows.groupBy("itemset")
            .agg(F.count(F.lit(1)).alias("n_baskets"),
                 F.count_distinct(spelling("line")).alias("n_spellings"),
                 F.min("id").alias("min_id"))
            .where(F.col("n_baskets") >= 2)
            .select("itemset", F.col("n_baskets").cast("bigint"), F.col("n_spellings").cast("bigint"), "min_id"))


def set_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets, distinct sets and maximal sets per set size."""
    rows = Baskets(spark, data_dir, []).parsed()
    sets = stable(rows.groupBy("items", "n").agg(F.count(F.lit(1)).alias("baskets")).withColumn("sid", F.monotonically_increasing_id()))
    per_n = sets.groupBy("n").agg(F.sum("baskets").alias("baskets"), F.count(F.lit(1)).alias("sets"))
    maxi = maximal_set_table(set_table(sets, key="sid")).groupBy("n").agg(F.count(F.lit(1)).alias("maximal"))
    return (per_n.join(maxi, "n", "left")
            .select("n", F.col("baskets").cast("bigint"), F.col("sets").cast("bigint"),
                    F.coalesce("maximal", F.lit(0)).cast("bigint").alias("maximal")))


def top_largest_maximal(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest maximal sets, ranked by size and then element-wise
    item order, with the number of baskets holding each."""
    b = Baskets(spark, data_dir)
    top = b.maximal().orderBy(F.col("n").desc(), F.col("items").asc()).limit(k)
    holders = (b.parsed().join(top.select("itemset"), "itemset", "left_semi")
               .groupBy("itemset").agg(F.count(F.lit(1)).alias("holders")))
    ranked = top.join(holders, "itemset", "left")
    w = Window.orderBy(F.col("n").desc(), F.col("items").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "itemset", "n",
                         F.coalesce("holders", F.lit(0)).cast("bigint").alias("holders"))


def precondition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the classic input assumptions: no repeated transactions, no item
    in every transaction, and how skewed the items are."""
    rows = Baskets(spark, data_dir).rows()
    n = rows.select(F.count(F.lit(1))).scalar()
    support = rows.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("s"))
    item_stats = support.agg(F.count(F.lit(1)).alias("items"),
                             F.sum(F.when(F.col("s") == n, 1).otherwise(0)).alias("universal_items"),
                             F.max("s").alias("max_s"))
    set_stats = rows.agg(F.count(F.lit(1)).alias("n_baskets"), F.count_distinct("itemset").alias("distinct_sets"))
    return (set_stats.select("n_baskets", "distinct_sets",
                             (F.col("n_baskets") - F.col("distinct_sets")).alias("repeated_sets"),
                             item_stats.select("items").scalar().alias("items"),
                             F.coalesce(item_stats.select("universal_items").scalar(), F.lit(0)).alias("universal_items"),
                             (item_stats.select("max_s").scalar() / F.col("n_baskets")).alias("max_item_share"))
            .select(F.col("n_baskets").cast("bigint"), F.col("distinct_sets").cast("bigint"),
                    F.col("repeated_sets").cast("bigint"), F.col("items").cast("bigint"),
                    F.col("universal_items").cast("bigint"), F.col("max_item_share").cast("double")))


# -- fingerprints ------------------------------------------------------------------

def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct canonical set keyed by the signed 32-bit base-31 hash of
    its canonical text.  The hash can collide; it is never used as identity."""
    rows = Baskets(spark, data_dir).parsed()
    return rows.select("itemset").distinct().select("itemset", fingerprint_of("itemset").alias("fingerprint"))


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint values shared by two or more distinct sets."""
    fp = fingerprint(spark, data_dir)
    return (fp.groupBy("fingerprint")
            .agg(F.count(F.lit(1)).alias("n_sets"), F.array_sort(F.collect_list("itemset")).alias("itemsets"))
            .where(F.col("n_sets") >= 2)
            .select("fingerprint", F.col("n_sets").cast("bigint"), "itemsets"))


# -- per-group maximal sets -------------------------------------------------------

def maximal_sets_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each UTC event day, the maximal sets among that day's baskets, with
    the number of that day's baskets holding exactly each set."""
    rows = Baskets(spark, data_dir).rows()
    return _per_group(rows, "event_date", with_count="baskets")


def maximal_sets_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each known user, the maximal sets among that user's baskets.  One
    crawler user holds a large share of rows; the containment join salts hot
    probe items, so that user's group is spread over many tasks."""
    rows = Baskets(spark, data_dir).rows().where(F.col("user_id").isNotNull())
    return _per_group(rows, "user_id", with_count="baskets")


def maximal_sets_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sales channel (null being a channel of its own), the maximal
    sets among that channel's baskets."""
    return _per_group(Baskets(spark, data_dir).parsed(), "channel")


def _per_group(rows: DataFrame, key: str, with_count: str | None = None) -> DataFrame:
    m = maximal_of(rows, "items", [key])
    out = m.select(key, "itemset", "n")
    if with_count:
        counts = rows.groupBy(key, "itemset").agg(F.count(F.lit(1)).alias(with_count))
        out = out.join(counts, [key, "itemset"]).select(key, "itemset", "n", F.col(with_count).cast("bigint"))
    return out


def merge_daily_maximal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-day maximal results into one overall result, as shard
    results are merged; ``days`` counts the dates whose result holds a set."""
    rows = Baskets(spark, data_dir).rows()
    daily = stable(maximal_of(rows, "items", ["event_date"]))
    merged = maximal_of(daily, "items")
    days = daily.groupBy("itemset").agg(F.count(F.lit(1)).alias("days"))
    return merged.join(days, "itemset").select("itemset", "n", F.col("days").cast("bigint"))


# -- catalog ----------------------------------------------------------------------

def unknown_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items used in current baskets that the item catalog lacks."""
    rows = Baskets(spark, data_dir).parsed()
    catalog = read_table(spark, data_dir, "item_catalog").select("item")
    return (rows.select(F.explode("items").alias("item"), "id")
            .join(catalog, "item", "left_anti")
            .groupBy("item").agg(F.count(F.lit(1)).alias("baskets"), F.min("id").alias("first_id"))
            .select("item", F.col("baskets").cast("bigint"), "first_id"))


def maximal_sets_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each maximal set with its items' catalog names (in item order, null
    when unknown), its departments and the number of unknown items."""
    m = stable(Baskets(spark, data_dir).maximal().withColumn("sid", F.monotonically_increasing_id()))
    catalog = read_table(spark, data_dir, "item_catalog").select("item", "name", "dept")
    per_item = (m.select("sid", F.posexplode("items").alias("pos", "item"))
                .join(catalog, "item", "left"))
    return (per_item.groupBy("sid")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("named"),
                 F.array_sort(F.collect_set("dept")).alias("depts"),
                 F.sum(F.when(F.col("name").isNull(), 1).otherwise(0)).alias("unknown"))
            .join(m.select("sid", "itemset"), "sid")
            .select("itemset", F.col("named.name").alias("names"), "depts", F.col("unknown").cast("bigint")))


# -- bundles ----------------------------------------------------------------------

def _bundle_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    bundles = read_table(spark, data_dir, "bundles")
    return canonical_rows(bundles, ["bundle_id"])


def _bundle_pairs(spark: SparkSession, data_dir: str, b: Baskets) -> DataFrame:
    """Pairs of a bundle and a current basket that holds it: ``(bundle_id, id, user_id)``."""
    bundles = _bundle_sets(spark, data_dir)
    small, large = set_table(bundles), set_table(b.rows())
    return (containment_join(small, large, strict=False)
            .join(_with_set_id(bundles, small).select(F.col("sid").alias("sub_sid"), "bundle_id"), "sub_sid")
            .join(_with_set_id(b.rows(), large).select(F.col("sid").alias("super_sid"), "id", "user_id"), "super_sid")
            .select("bundle_id", "id", "user_id"))


def bundle_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each promoted bundle paired with every current basket holding all its items."""
    return _bundle_pairs(spark, data_dir, Baskets(spark, data_dir)).select("bundle_id", "id")


def bundle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every bundle: whether its line reads, and how many current baskets
    and distinct users hold all its items."""
    b = Baskets(spark, data_dir)
    bundles = read_table(spark, data_dir, "bundles")
    pairs = _bundle_pairs(spark, data_dir, b)
    counts = pairs.groupBy("bundle_id").agg(F.count(F.lit(1)).alias("baskets"), F.count_distinct("user_id").alias("users"))
    status = line_status("line")
    return (bundles.join(counts, "bundle_id", "left")
            .select("bundle_id", "name",
                    F.when(status == STATUS_VALID, "ok").when(status == STATUS_EMPTY, "empty").otherwise("invalid").alias("status"),
                    F.coalesce("baskets", F.lit(0)).cast("bigint").alias("baskets"),
                    F.coalesce("users", F.lit(0)).cast("bigint").alias("users")))


# -- published results ---------------------------------------------------------------

def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of published result files parsed by the line rule, unreadable ones dropped."""
    return canonical_rows(read_table(spark, data_dir, "prior_results"), ["run_id"])


def merge_prior_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all published result runs into one maximal result; ``runs`` counts
    the runs holding exactly each set."""
    pub = stable(_published(spark, data_dir))
    merged = maximal_of(pub)
    runs = pub.groupBy("itemset").agg(F.count_distinct("run_id").alias("runs"))
    return merged.join(runs, "itemset").select("itemset", "n", F.col("runs").cast("bigint"))


def nonmaximal_published_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published sets that another line of the same run strictly contains."""
    pub = _published(spark, data_dir)
    pairs = strict_superset_pairs(pub, "items", ["run_id"])
    return (pairs.groupBy("run_id", "sub_items").agg(F.count(F.lit(1)).alias("n_supersets"))
            .select("run_id", itemset_text("sub_items").alias("itemset"), F.col("n_supersets").cast("bigint")))


def reconcile_sets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two tables of canonical texts: 'both', 'left_only' or 'right_only'."""
    l = left.select(F.col("itemset").alias("l")).distinct()
    r = right.select(F.col("itemset").alias("r")).distinct()
    return (l.join(r, l["l"] == r["r"], "full")
            .select(F.coalesce("l", "r").alias("itemset"),
                    F.when(F.col("l").isNull(), "right_only").when(F.col("r").isNull(), "left_only")
                    .otherwise("both").alias("status")))


def reconcile_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current maximal sets against all published result lines, set by set."""
    return reconcile_sets(Baskets(spark, data_dir).maximal(), _published(spark, data_dir))


def uncovered_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current baskets that no published result set covers."""
    b = Baskets(spark, data_dir)
    rows = b.rows()
    sets = set_table(rows)
    covered = covered_sids(sets, set_table(_published(spark, data_dir)))
    return _with_set_id(rows, sets).join(covered, "sid", "left_anti").select("id", "itemset", "n")


# -- feed quality -----------------------------------------------------------------

def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality counts: re-deliveries, corrected ids, unreadable lines and late arrivals."""
    feed = read_feed(spark, data_dir).withColumn("event_date", utc_date("event_ts"))
    totals = feed.groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))
    distinct = feed.distinct()
    status = line_status("line")
    late = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) > F.lit(3600 * 1000000)
    per_distinct = (distinct.groupBy("event_date")
                    .agg(F.count(F.lit(1)).alias("distinct_rows"),
                         F.count_distinct("id").alias("ids"),
                         F.sum(F.when(F.col("line").isNull(), 1).otherwise(0)).alias("null_lines"),
                         F.sum(F.when(F.col("line").isNotNull() & (status == STATUS_EMPTY), 1).otherwise(0)).alias("empty_lines"),
                         F.sum(F.when(status == "invalid", 1).otherwise(0)).alias("invalid_lines"),
                         F.sum(F.when(late, 1).otherwise(0)).alias("late_rows")))
    corrected = (distinct.groupBy("event_date", "id")
                 .agg(F.count_distinct(F.struct("line")).alias("lines"))
                 .groupBy("event_date").agg(F.sum(F.when(F.col("lines") >= 2, 1).otherwise(0)).alias("corrected_ids")))
    out = totals.join(per_distinct, "event_date").join(corrected, "event_date")
    cols = ["rows", "distinct_rows", "redelivered", "ids", "corrected_ids", "null_lines", "empty_lines",
            "invalid_lines", "late_rows"]
    out = out.withColumn("redelivered", F.col("rows") - F.col("distinct_rows"))
    return out.select("event_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# -- approximate profiles ------------------------------------------------------------

def approx_distinct_sets(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sets per event day plus an overall
    row (event_date null); relative standard deviation ``rsd``."""
    rows = Baskets(spark, data_dir).parsed()
    return (rows.rollup("event_date")
            .agg(F.approx_count_distinct("itemset", rsd).cast("double").alias("distinct_sets_est"))
            .select("event_date", "distinct_sets_est"))


def approx_frequent_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items held by at least ``min_share`` of current baskets, with counts.

    Counting per item with map-side combining costs one shuffle of at most one
    row per item and task, the same as merging sketches, so the counts here
    are exact and trivially inside any error bound.
    """
    rows = Baskets(spark, data_dir).rows()
    n = rows.select(F.count(F.lit(1))).scalar()
    return (rows.select(F.explode("items").alias("item")).groupBy("item")
            .agg(F.count(F.lit(1)).alias("baskets_est"))
            .where(F.col("baskets_est") >= n * F.lit(min_share))
            .select("item", F.col("baskets_est").cast("bigint")))


def approx_set_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of set size per channel (null a channel of its
    own) and the exact maximum."""
    rows = Baskets(spark, data_dir).parsed()
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("channel").agg(q.alias("q"), F.max("n").alias("max_n"))
            .select("channel", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
                    F.col("q")[2].cast("bigint").alias("p99"), F.col("max_n").cast("bigint")))
