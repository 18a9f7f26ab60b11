"""Record linkage across and within sources.

Records are identified by ``(FILE_NAME, ROW_NO)``. Records with identical
values are first collapsed to one distinct value. The distinct values of a
block are dealt into buckets and every bucket meets every other, so a crowded
address spreads over many tasks. A pair goes to the name scorer only if its
lengths and shared characters allow a score that high: the matched characters
of the score are among those that both values hold, counted with repeats, so
no pair that reaches the threshold is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordforge.functions.similarity import compare_buckets, length_compatible, score
from recordforge.session import lineage_cut

BUCKET_VALUES = 64
COMPARED_VALUES = 256
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 "


def record_id(file_name, row_no):
    """One value per record that sorts like (FILE_NAME, ROW_NO)."""
    return F.struct(F.col(file_name).cast("int").alias("file"), F.col(row_no).cast("bigint").alias("row"))


def id_file(col):
    return col["file"]


def id_row(col):
    return col["row"]


def character_counts(value: Column) -> Column:
    """How often each character of ``ALPHABET`` occurs in a value, then how many others it has."""
    count = lambda ch: F.length(value) - F.length(F.replace(value, ch, F.lit("")))
    known = F.transform(F.array(*[F.lit(ch) for ch in ALPHABET]), count)
    return F.concat(known, F.array(F.length(value) - F.aggregate(known, F.lit(0), lambda a, b: a + b)))


def _enough_shared(counts_a: str, counts_b: str, threshold: int) -> Column:
    """Whether the characters that both values hold allow a score of ``threshold``."""
    shared = F.aggregate(F.zip_with(counts_a, counts_b, lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    return 200 * shared >= F.lit(threshold - 0.5) * (F.length("A") + F.length("B"))


def value_pairs(values: DataFrame, key_cols, col: str) -> DataFrame:
    """Every two distinct values ``A`` < ``B`` of ``col`` within equal ``key_cols``.

    The values of a block are dealt into buckets, so a crowded block spreads over many tasks.
    """
    key_cols = list(key_cols)
    distinct = values.select(*key_cols, F.col(col).alias("v")).filter(F.col("v").isNotNull()).distinct()
    sizes = (distinct.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
             .withColumn("_n", F.ceil(F.col("_n") / BUCKET_VALUES).cast("int")))
    dealt = (distinct.join(sizes, key_cols)
             .withColumn("_own", F.pmod(F.xxhash64("v"), "_n").cast("int")))
    left = dealt.select(*key_cols, F.col("v").alias("A"), F.col("_own").alias("_i"),
                        F.explode(F.sequence("_own", F.col("_n") - 1)).alias("_j"))
    right = dealt.select(*key_cols, F.col("v").alias("B"), F.col("_own").alias("_j"),
                         F.explode(F.sequence(F.lit(0), "_own")).alias("_i"))
    met = left.join(right, key_cols + ["_i", "_j"]).filter((F.col("_i") < F.col("_j")) | (F.col("A") < F.col("B")))
    return met.select(*key_cols, F.least("A", "B").alias("A"), F.greatest("A", "B").alias("B"))


def _compared(values: DataFrame, key_cols: list[str], threshold: int, connect: bool = False) -> DataFrame:
    """Key columns, ``ONE``, ``OTHER`` and ``SCORE`` of similar values within equal keys.

    ``values`` holds structs ``e`` with the value ``v``, no value twice in a block. A block of many values is
    dealt into buckets; each bucket is compared in itself and with every other one, in tasks of their own.
    """
    sizes = values.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    dealt = values.join(sizes, key_cols).withColumn("_n", F.ceil(F.col("_n") / COMPARED_VALUES).cast("int"))
    buckets = lineage_cut(dealt.groupBy(*key_cols, "_n", F.pmod(F.xxhash64("e.v"), "_n").cast("int").alias("_i"))
                          .agg(F.collect_list("e").alias("ONE")), "buckets")
    many = buckets.filter("_n > 1")
    left = many.withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).filter("_i < _j")
    right = many.select(*key_cols, F.col("_i").alias("_j"), F.col("ONE").alias("OTHER"))
    both = left.join(right, [*key_cols, "_j"]).select(*key_cols, "_i", "_j", "ONE", "OTHER")
    alone = buckets.select(*key_cols, "_i", F.col("_i").alias("_j"), "ONE", F.lit(None).cast(buckets.schema["ONE"].dataType).alias("OTHER"))
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = alone.unionByName(both).repartition(tasks, *key_cols, "_i", "_j").drop("_i", "_j")
    element = buckets.schema["ONE"].dataType.elementType
    schema = T.StructType([met.schema[k] for k in key_cols] + [T.StructField("ONE", element), T.StructField("OTHER", element), T.StructField("SCORE", T.IntegerType())])
    return met.mapInArrow(compare_buckets(threshold, connect), schema)


def similar_value_pairs(values: DataFrame, key_cols, col: str, threshold: int) -> DataFrame:
    """Pairs of distinct values of ``col`` within equal ``key_cols`` whose ordered score reaches ``threshold``.

    Output: key columns, ``A`` < ``B`` (the two values) and ``SCORE`` = gestalt score of A against B.
    """
    distinct = values.filter(F.col(col).isNotNull()).select(*key_cols, F.struct(F.col(col).alias("v")).alias("e")).distinct()
    return _compared(distinct, list(key_cols), threshold).select(*key_cols, F.col("ONE.v").alias("A"), F.col("OTHER.v").alias("B"), "SCORE")


def connecting_links(values: DataFrame, key_cols, col: str, id_col: str, threshold: int, keep=()) -> DataFrame:
    """``src, dst`` and the key columns ``keep``: as many links between IDs of similar values as it takes to connect all that such links connect.

    No value may stand twice in a block. A crowd of values that are all alike gives few links, not one for each pair.
    """
    held = values.select(*key_cols, F.struct(F.col(col).alias("v"), F.col(id_col).alias("id")).alias("e"))
    return _compared(held, list(key_cols), threshold, connect=True).select(F.col("ONE.id").alias("src"), F.col("OTHER.id").alias("dst"), *keep)


def _met_known(values: DataFrame, known: DataFrame, key_cols: list[str], col: str, keep=()) -> DataFrame:
    """Each new value ``A`` with each known value ``B`` of its block, and the characters that both hold.

    Only known values of the blocks that new ones are in take part, dealt into buckets, so a
    crowded block spreads over many tasks.
    """
    new = values.select(*key_cols, F.col(col).alias("A")).distinct()
    old = known.select(*key_cols, F.col(col).alias("B"), *keep).join(new.select(*key_cols).distinct(), key_cols, "left_semi")
    sizes = old.groupBy(*key_cols).agg(F.ceil(F.count(F.lit(1)) / BUCKET_VALUES).cast("int").alias("_n"))
    left = new.join(sizes, key_cols).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_n") - 1))).withColumn("_ca", character_counts(F.col("A")))
    right = old.join(sizes, key_cols).withColumn("_i", F.pmod(F.xxhash64("B"), "_n").cast("int")).withColumn("_cb", character_counts(F.col("B")))
    return left.drop("_n").join(right.drop("_n"), key_cols + ["_i"])


def similar_to_known(values: DataFrame, known: DataFrame, key_cols, col: str, threshold: int, keep=()) -> DataFrame:
    """Pairs of a new and a known value of ``col`` within equal ``key_cols`` whose score reaches ``threshold``.

    Output: key columns, ``A`` (new), ``B`` (known), ``SCORE`` and the ``keep`` columns of ``known``.
    """
    likely = _met_known(values, known, list(key_cols), col, keep).filter(
        length_compatible(F.length("A"), F.length("B"), threshold) & _enough_shared("_ca", "_cb", threshold))
    return (likely.withColumn("SCORE", score(F.least("A", "B"), F.greatest("A", "B"))).filter(F.col("SCORE") >= threshold)
            .select(*key_cols, "A", "B", "SCORE", *keep))


def highest_scores(values: DataFrame, known: DataFrame, key_cols, col: str) -> DataFrame:
    """Key columns, ``A`` and ``SCORE``: the highest score of each new value with any known value of its block.

    The known value that shares most characters is scored first. Another one is scored
    only if its shared characters allow more.
    """
    key_cols = list(key_cols)
    shared = F.aggregate(F.zip_with("_ca", "_cb", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    limit = F.when(F.col("A") == F.col("B"), 100.0).otherwise(200 * shared / (F.length("A") + F.length("B")))
    pairs = _met_known(values, known, key_cols, col).select(*key_cols, "A", "B", limit.alias("LIMIT"))
    scored = F.when(F.col("B").isNotNull(), score(F.least("A", "B"), F.greatest("A", "B")))
    first = pairs.groupBy(*key_cols, "A").agg(F.max_by("B", F.struct("LIMIT", "B")).alias("B")).withColumn("SCORE", scored).drop("B")
    first = lineage_cut(first, "first_scores")
    others = pairs.join(first, key_cols + ["A"]).filter(F.col("LIMIT") >= F.col("SCORE") + 0.5).withColumn("SCORE", scored)
    return first.unionByName(others.select(*first.columns)).groupBy(*key_cols, "A").agg(F.max("SCORE").alias("SCORE"))


def all_value_pairs(values: DataFrame, key_cols, col: str) -> DataFrame:
    """Every pair of distinct values within equal keys, scored; for callers that must see every pair."""
    return similar_value_pairs(values, key_cols, col, 0)


def _records(records: DataFrame) -> DataFrame:
    return records.withColumn("_id", record_id("FILE_NAME", "ROW_NO"))


def expand_record_pairs(records: DataFrame, value_pairs: DataFrame, key_cols, col: str,
                        include_equal: bool, extra_equal_filter=None) -> DataFrame:
    """Turn value pairs into record pairs (lower id first), optionally adding pairs of equal values.

    The number of record pairs is the output's own size: every record
    holding value A is paired with every record holding value B.
    """
    key_cols = list(key_cols)
    recs = _records(records).select(*key_cols, col, "_id")
    a = recs.select(*key_cols, F.col(col).alias("A"), F.col("_id").alias("_ida"))
    b = recs.select(*key_cols, F.col(col).alias("B"), F.col("_id").alias("_idb"))
    cross = (value_pairs.join(a, key_cols + ["A"]).join(b, key_cols + ["B"])
             .select(*key_cols, "A", "B", "SCORE", "_ida", "_idb"))
    out = cross
    if include_equal:
        eq_src = recs if extra_equal_filter is None else recs.filter(extra_equal_filter)
        ea = eq_src.select(*key_cols, F.col(col).alias("A"), F.col("_id").alias("_ida"))
        eb = eq_src.select(*key_cols, F.col(col).alias("B"), F.col("_id").alias("_idb"))
        same = (ea.join(eb, [ea[k] == eb[k] for k in key_cols] + [ea["A"] == eb["B"]])
                .filter(F.col("_ida") < F.col("_idb"))
                .select(*[ea[k] for k in key_cols], ea["A"], eb["B"], F.lit(100).alias("SCORE"), "_ida", "_idb"))
        out = out.unionByName(same)
    lo, hi = F.least("_ida", "_idb"), F.greatest("_ida", "_idb")
    a_is_lo = F.col("_ida") < F.col("_idb")
    return out.select(
        *key_cols, lo.alias("_id1"), hi.alias("_id2"),
        F.when(a_is_lo, F.col("A")).otherwise(F.col("B")).alias("V1"),
        F.when(a_is_lo, F.col("B")).otherwise(F.col("A")).alias("V2"),
        "SCORE")


def _named(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        id_file(F.col("_id1")).alias("FILE_NAME_1"), id_row(F.col("_id1")).alias("ROW_NO_1"),
        id_file(F.col("_id2")).alias("FILE_NAME_2"), id_row(F.col("_id2")).alias("ROW_NO_2"), "V1", "V2", "SCORE")


SITE = ["ADDRESS", "CITY", "ZIPCODE"]
NAME_SITE = ["ENTITY", "CITY", "ZIPCODE", "HOUSE"]


def with_house_number(records: DataFrame) -> DataFrame:
    """HOUSE: the run of digits that starts ADDRESS, null when it does not start with a digit."""
    house = F.regexp_extract(F.col("ADDRESS"), r"^(\d+)", 1)
    return records.withColumn("HOUSE", F.when(house != "", house))


def _listing(name, address):
    return F.struct(F.col(name).alias("ENTITY"), F.col(address).alias("ADDRESS"), "CITY", "ZIPCODE")


def _both_links(pairs_of, *tables: DataFrame) -> DataFrame:
    """``ONE, OTHER, SCORE``: listings linked by name at one address, and by address under one name and house number."""
    names = pairs_of(*tables, SITE, "ENTITY")
    addresses = pairs_of(*[with_house_number(t).filter(F.col("HOUSE").isNotNull()) for t in tables], NAME_SITE, "ADDRESS")
    rest = [c for c in names.columns if c not in (*SITE, "A", "B", "SCORE")]
    return (names.select(_listing("A", "ADDRESS").alias("ONE"), _listing("B", "ADDRESS").alias("OTHER"), "SCORE", *rest)
            .unionByName(addresses.select(_listing("ENTITY", "A").alias("ONE"), _listing("ENTITY", "B").alias("OTHER"), "SCORE", *rest)))


def listing_links(listings: DataFrame, threshold: int = 70) -> DataFrame:
    """``ONE, OTHER, SCORE`` for each two different listings (name, address, city, ZIP) that are linked."""
    return _both_links(lambda t, keys, col: similar_value_pairs(t, keys, col, threshold), listings)


def known_listing_links(listings: DataFrame, known: DataFrame, threshold: int = 70, keep=()) -> DataFrame:
    """``ONE, OTHER, SCORE`` for each listing and each known one linked with it or equal to it, with the known one's ``keep`` columns."""
    return _both_links(lambda t, k, keys, col: similar_to_known(t, k, keys, col, threshold, keep), listings, known)


def best_known_scores(listings: DataFrame, known: DataFrame) -> DataFrame:
    """``ONE, SCORE``: the highest score, however low, of each listing with the known ones it can be compared with."""
    house = lambda t: with_house_number(t).filter(F.col("HOUSE").isNotNull())
    names = highest_scores(listings, known, SITE, "ENTITY").select(_listing("A", "ADDRESS").alias("ONE"), "SCORE")
    addresses = highest_scores(house(listings), house(known), NAME_SITE, "ADDRESS").select(_listing("ENTITY", "A").alias("ONE"), "SCORE")
    return names.unionByName(addresses).groupBy("ONE").agg(F.max("SCORE").alias("SCORE"))


def name_links(records: DataFrame, threshold: int = 70) -> DataFrame:
    """Record pairs at one address whose names score at least ``threshold``; exact repeats included."""
    vp = similar_value_pairs(records, SITE, "ENTITY", threshold)
    pairs = _named(expand_record_pairs(records, vp, SITE, "ENTITY", include_equal=True))
    return pairs.select("FILE_NAME_1", "ROW_NO_1", "FILE_NAME_2", "ROW_NO_2",
                        F.col("V1").alias("ENTITY_1"), F.col("V2").alias("ENTITY_2"),
                        F.col("SCORE").cast("int").alias("NAME_SCORE"))


def address_links(records: DataFrame, threshold: int = 70) -> DataFrame:
    """Record pairs with equal name, city, ZIP and house number whose addresses score at least ``threshold``."""
    housed = with_house_number(records).filter(F.col("HOUSE").isNotNull())
    vp = similar_value_pairs(housed, NAME_SITE, "ADDRESS", threshold)
    pairs = _named(expand_record_pairs(housed, vp, NAME_SITE, "ADDRESS", include_equal=True))
    return pairs.select("FILE_NAME_1", "ROW_NO_1", "FILE_NAME_2", "ROW_NO_2",
                        F.col("V1").alias("ADDRESS_1"), F.col("V2").alias("ADDRESS_2"),
                        F.col("SCORE").cast("int").alias("ADDRESS_SCORE"))


def route_pairs(records: DataFrame, accept: int = 90, review: int = 70) -> DataFrame:
    """Every record pair at one address with its name score and route: merge, review or new."""
    vp = all_value_pairs(records, SITE, "ENTITY")
    pairs = _named(expand_record_pairs(records, vp, SITE, "ENTITY", include_equal=True))
    route = (F.when(F.col("SCORE") >= accept, "merge").when(F.col("SCORE") >= review, "review").otherwise("new"))
    return pairs.select("FILE_NAME_1", "ROW_NO_1", "FILE_NAME_2", "ROW_NO_2",
                        F.col("SCORE").cast("int").alias("NAME_SCORE"), route.alias("ROUTE"))


def review_pairs(records: DataFrame, accept: int = 90, review: int = 70) -> DataFrame:
    """The pairs routed to review, found as links are, at the review threshold."""
    vp = similar_value_pairs(records, SITE, "ENTITY", review).filter(F.col("SCORE") < accept)
    pairs = _named(expand_record_pairs(records, vp, SITE, "ENTITY", include_equal=False))
    return pairs.select("FILE_NAME_1", "ROW_NO_1", "FILE_NAME_2", "ROW_NO_2",
                        F.col("V1").alias("ENTITY_1"), F.col("V2").alias("ENTITY_2"),
                        F.col("SCORE").cast("int").alias("NAME_SCORE"))
