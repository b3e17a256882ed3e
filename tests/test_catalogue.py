"""Name search, quantiles and ranking laws on small hand-made and shipped tables."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from summitry.functions.fold import fold_key
from summitry.operators import catalogue as C
from summitry.operators.ordinal import with_group_rank
from summitry.plans import catalogue
from tests.conftest import sf_dir

PEAK_DDL = ("peak_id long, search_name string, name string, is_active boolean, feature_type string, "
            "elevation_m int, latitude decimal(9,6), longitude decimal(9,6)")


def _peaks(spark, rows):
    full = [(i, s, s, a, "fjell", 100, Decimal("60.000000"), Decimal("8.000000")) for i, s, a in rows]
    return spark.createDataFrame(full, PEAK_DDL)


def test_search_folds_accents_but_keeps_eng_and_t_stroke(spark):
    peak = _peaks(spark, [(1, "Galdhøpiggen", True), (2, "Skårasalen", True), (3, "Čearru", True),
                          (4, "Ŋuorra", True), (5, "Nuorra", True), (6, "Ŧáhppi", True), (7, "Tahppi", True),
                          (8, "Gaustatoppen", False), (9, "Ærfjellet", True)])
    terms = spark.createDataFrame([("Galdhopiggen",), ("SKARASALEN",), ("cearru",), ("Nuorra",), ("Tahppi",),
                                   ("gaustatoppen",), ("AErfjellet",)], "term string")
    got = sorted((r["term"], r["peak_id"]) for r in C.name_search(peak, terms).collect())
    assert got == [("AErfjellet", 9), ("Galdhopiggen", 1), ("Nuorra", 5), ("SKARASALEN", 2), ("Tahppi", 7),
                   ("cearru", 3)]


def test_every_built_term_finds_its_peaks(spark):
    root = sf_dir("sf0.01")
    res = catalogue.peak_name_search_query(spark, root)
    peak = spark.read.parquet(f"{root}/peak.parquet").filter("is_active")
    own = peak.select("peak_id", fold_key(F.col("search_name")).alias("term"))
    assert own.join(res, ["term", "peak_id"], "left_anti").count() == 0
    assert res.filter(F.col("term") != F.upper("term")).count() == 0


def test_quantiles_within_rank_error(spark):
    root = sf_dir("sf0.1")
    res = catalogue.peak_height_quantiles_query(spark, root).collect()
    peak = spark.read.parquet(f"{root}/peak.parquet").filter("is_active AND elevation_m IS NOT NULL")
    groups = {}
    for r in peak.select("feature_type", "elevation_m").collect():
        groups.setdefault(r["feature_type"], []).append(r["elevation_m"])
    assert {(r["feature_type"], r["q"]) for r in res} == {(g, q) for g in groups for q in (0.1, 0.5, 0.9, 0.99)}
    for r in res:
        vals = sorted(groups[r["feature_type"]])
        n = len(vals)
        assert r["peaks"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["elevation_m"]]
        tol = max(1.0, 0.01 * n)
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= tol


def test_group_rank_splits_a_hot_group(spark):
    rows = [("hot", i, datetime(2020, 1, 1 + i % 28)) for i in range(3000)] + \
           [(f"u{j}", j, datetime(2021, 1, 1)) for j in range(50)]
    df = spark.createDataFrame(rows, "user_id string, n int, ts timestamp").repartition(5)
    ranked = with_group_rank(df, ["user_id"], [-F.unix_timestamp("ts"), "n"])
    got = {(r["user_id"], r["n"]): r["rank"] for r in ranked.collect()}
    hot = sorted([r for r in rows if r[0] == "hot"], key=lambda r: (-r[2].timestamp(), r[1]))
    assert [got[("hot", r[1])] for r in hot] == list(range(1, 3001))
    assert all(got[(f"u{j}", j)] == 1 for j in range(50))


def test_defaults_fill_absent_columns_only(spark):
    from datetime import datetime

    from summitry.operators.defaults import apply_defaults

    rows = spark.createDataFrame([("t1", None)], "trip_id string, privacy string")
    out = apply_defaults(rows, "trip", "2026-01-01 00:00:00").collect()[0]
    assert out["privacy"] is None and out["created_at"] == datetime(2026, 1, 1)
    runs = apply_defaults(spark.createDataFrame([(1,)], "run_id long"), "ingest_run", "2026-01-01 00:00:00")
    assert runs.collect()[0]["status"] == "running"
