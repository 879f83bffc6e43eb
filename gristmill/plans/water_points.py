"""Water-point survey jobs: profiling, cleaning, encoding, splitting and imputing.

Inputs are ``pump_train`` and ``pump_test`` (one row per water point) and
``pump_labels`` (status per training id; some ids unlabelled, some label rows
repeated as exact copies). Every statistic is fitted on training rows only and
applied to every split alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristmill.functions.random import uniform
from gristmill.operators import features as fx
from gristmill.operators import profile as pf
from gristmill.operators.ordering import first_k_flag
from gristmill.operators.percentiles import column_percentiles
from gristmill.session import scratch_path
from gristmill.sources.tables import read_table

STATUS_CODES = {"functional": 2, "functional needs repair": 1, "non functional": 0}
STATUS_NAMES = {v: k for k, v in STATUS_CODES.items()}
PROFILE_NUMERIC = ["amount_tsh", "gps_height", "population", "longitude", "latitude", "construction_year"]
ONE_HOT_COLUMNS = ["basin", "extraction_type_class", "management_group", "payment_type", "water_quality",
                   "quantity_group", "source_type", "source_class", "waterpoint_type_group"]
FREE_TEXT = ["wpt_name", "subvillage", "scheme_name", "ward", "lga", "recorded_by", "date_recorded"]
COLLAPSED = ["funder", "installer", "scheme_management"]
SURVEY_ANCHOR = "2013-12-03"
# Columns of the raw survey records, in file order.
PUMP_COLUMNS = [
    "id", "amount_tsh", "date_recorded", "funder", "gps_height", "installer", "longitude", "latitude",
    "wpt_name", "num_private", "basin", "subvillage", "region", "region_code", "district_code", "lga", "ward",
    "population", "public_meeting", "recorded_by", "scheme_management", "scheme_name", "permit",
    "construction_year", "extraction_type", "extraction_type_group", "extraction_type_class", "management",
    "management_group", "payment", "payment_type", "water_quality", "quality_group", "quantity",
    "quantity_group", "source", "source_type", "source_class", "waterpoint_type", "waterpoint_type_group",
]
PUMP_NON_STRING = {"id", "amount_tsh", "gps_height", "longitude", "latitude", "num_private", "region_code",
                   "district_code", "population", "public_meeting", "permit", "construction_year"}
PUMP_STRING_COLUMNS = [c for c in PUMP_COLUMNS if c not in PUMP_NON_STRING]


def status_code(col: str = "status_group"):
    m = F.create_map(*[x for k, v in STATUS_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(col)).cast("int")


def status_name(col: str = "label"):
    m = F.create_map(*[x for k, v in STATUS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, F.col(col))


def pump_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pump_train")


def pump_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pump_test")


def pump_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per id: repeated label rows are copies, so one is kept."""
    return (read_table(spark, data_dir, "pump_labels").groupBy("id")
            .agg(F.min("status_group").alias("status_group")))


def labelled_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows that have a label, with ``status_group`` and its code ``label``."""
    return (pump_train(spark, data_dir).join(pump_labels(spark, data_dir), "id", "inner")
            .withColumn("label", status_code()))


# ---------------------------------------------------------------- profiling


def water_point_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column of the raw training records (zeros and placeholders are not null)."""
    return pf.null_counts(pump_train(spark, data_dir))


def water_point_value_counts(spark: SparkSession, data_dir: str, column: str = "funder") -> DataFrame:
    """Frequency of each exact value of ``column`` in training records, largest first."""
    return pf.value_counts(pump_train(spark, data_dir), column)


def water_point_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles, max of every numeric training column except id."""
    df = pump_train(spark, data_dir)
    return pf.describe(df, pf.numeric_columns(df, exclude=["id"]), exact=True)


def water_point_numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the exact summary, with quartiles from a bounded-memory quantile sketch."""
    df = pump_train(spark, data_dir)
    return pf.describe(df, pf.numeric_columns(df, exclude=["id"]), exact=False)


def water_point_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r and rows used for every ordered pair of numeric columns."""
    df = pump_train(spark, data_dir)
    return pf.correlations(df, pf.numeric_columns(df, exclude=["id"]))


def water_point_label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (categorical column, value, status) over labelled training rows."""
    df = labelled_train(spark, data_dir)
    raw = pump_train(spark, data_dir)
    cols = [c for c in pf.string_columns(raw) if c not in FREE_TEXT] + ["public_meeting", "permit"]
    return pf.category_by_label(df, cols, "status_group")


def water_point_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Construction-year histogram per status: 10 bins over [1950, 2010]; year <= 0 counts as 1950."""
    df = labelled_train(spark, data_dir)
    year = F.when(F.col("construction_year") <= 0, F.lit(1950)).otherwise(F.col("construction_year"))
    return pf.equal_width_histogram(df.withColumn("year", year), "year", 1950.0, 2010.0, 10,
                                    "status_group", list(STATUS_CODES))


def water_point_letter_values(spark: SparkSession, data_dir: str, depth: int = 4) -> DataFrame:
    """Letter values (median, fourths, eighths, ...) per numeric column and status."""
    return pf.letter_values(labelled_train(spark, data_dir), PROFILE_NUMERIC, "status_group", depth)


def water_point_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of amount_tsh, population, gps_height, raw and log10(x + 1)."""
    df = pump_train(spark, data_dir).select("amount_tsh", "population", "gps_height")
    parts = []
    for c in ["amount_tsh", "population", "gps_height"]:
        parts.append(pf.kernel_density(df, c, F.col(c), c, "raw"))
        parts.append(pf.kernel_density(df, c, fx.log1p10(c), c, "log"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def water_point_pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Joint binned counts of every numeric column pair per status."""
    df = labelled_train(spark, data_dir).select("status_group", *PROFILE_NUMERIC)
    return pf.pair_grid(df, PROFILE_NUMERIC, "status_group", bins)


# ---------------------------------------------------------------- records and splits


def water_point_records_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test records stacked by column name, with ``source`` 'train' or 'test'."""
    train = pump_train(spark, data_dir).withColumn("source", F.lit("train"))
    test = pump_test(spark, data_dir).withColumn("source", F.lit("test"))
    out = train.unionByName(test, allowMissingColumns=True)
    first = ["id", "source", "funder", "construction_year", "date_recorded"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def split_labelled(labelled: DataFrame, seed: int = 42, train_share: float = 0.9) -> DataFrame:
    """Add ``split``: exactly floor(share * n) 'train' rows by the seeded uniform of id, rest 'validation'."""
    n = labelled.count()
    keyed = labelled.withColumn("_u", uniform(seed, "id"))
    flagged = first_k_flag(keyed, ["_u", "id"], int(np.floor(train_share * n)), "_train", uniform=True)
    return (flagged.withColumn("split", F.when(F.col("_train"), "train").otherwise("validation"))
            .drop("_u", "_train"))


def water_point_train_validation_split(spark: SparkSession, data_dir: str, seed: int = 42,
                                       train_share: float = 0.9) -> DataFrame:
    """Exact 90/10 random split of labelled training ids, a function of (seed, id) only."""
    ids = pump_train(spark, data_dir).select("id").join(pump_labels(spark, data_dir).select("id"), "id")
    return split_labelled(ids, seed, train_share).select("id", "split")


# ---------------------------------------------------------------- cleaning and encoding


def fit_cleaning(train: DataFrame) -> dict:
    """Statistics of the cleaning rules, from training rows only (a handful of numbers)."""
    row = train.agg(
        F.avg(F.col("longitude").cast("double")).alias("longitude"),
        F.avg(F.when(F.col("construction_year") != 0,
                     F.year(F.to_date("date_recorded")) - F.col("construction_year"))).alias("tenure"),
    ).first()
    medians = column_percentiles(train, {c: F.col(c) for c in ("population", "gps_height")}, [0.5])
    return {
        "keep": {c: fx.top_values(train, c, 5) for c in COLLAPSED},
        **{c: m[0] if m else None for c, m in medians.items()},
        "longitude": row["longitude"], "tenure": row["tenure"],
    }


def apply_cleaning(stats: dict) -> list:
    """The cleaned feature columns, as expressions over the raw record."""
    date = F.to_date("date_recorded")
    tenure = F.when(F.col("construction_year") == 0, F.lit(stats["tenure"]).cast("double")).otherwise(
        (F.year(date) - F.col("construction_year")).cast("double"))
    return [
        *[fx.collapse_categories(c, stats["keep"][c]).alias(c) for c in COLLAPSED],
        fx.flag_text("public_meeting").alias("public_meeting"),
        fx.flag_text("permit").alias("permit"),
        fx.replace_sentinel("population", stats["population"]).alias("population"),
        fx.replace_sentinel("gps_height", stats["gps_height"]).alias("gps_height"),
        fx.replace_sentinel("longitude", stats["longitude"]).alias("longitude"),
        fx.bin_decades("construction_year").alias("decade"),
        tenure.alias("tenure"),
        F.datediff(F.lit(SURVEY_ANCHOR).cast("date"), date).cast("int").alias("days_since"),
        fx.log1p10("amount_tsh").alias("amount_log"),
    ]


def all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test records with split and label (null for test and unlabelled ids)."""
    labels = pump_labels(spark, data_dir).withColumn("label", status_code()).select("id", "label")
    train = pump_train(spark, data_dir).withColumn("split", F.lit("train"))
    test = pump_test(spark, data_dir).withColumn("split", F.lit("test"))
    both = train.unionByName(test, allowMissingColumns=True)
    return both.join(labels, "id", "left")


def water_point_feature_table(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Cleaned, encoded features for every train and test id.

    Written as Parquet to ``output_path``, by default a new ``water-point-features`` folder in the checkpoint area.
    """
    stats = fit_cleaning(pump_train(spark, data_dir))
    out = all_records(spark, data_dir).select("id", "split", "label", *apply_cleaning(stats))
    path = output_path or scratch_path(spark, "water-point-features")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def water_point_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators (id, feature, indicator) with levels learned from training rows."""
    both = pump_train(spark, data_dir).select("id", *ONE_HOT_COLUMNS).unionByName(
        pump_test(spark, data_dir).select("id", *ONE_HOT_COLUMNS))
    return fx.one_hot_long(both, "id", pump_train(spark, data_dir), ONE_HOT_COLUMNS)


def water_point_robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10(x + 1), then (x' - median) / IQR with training statistics, for every id and column."""
    cols = ["amount_tsh", "population", "gps_height"]
    stats = fx.robust_stats(pump_train(spark, data_dir), {c: fx.log1p10(c) for c in cols})
    both = pump_train(spark, data_dir).select("id", *cols).unionByName(pump_test(spark, data_dir).select("id", *cols))
    arr = F.array(*[F.struct(F.lit(c).alias("column"), fx.robust_scale(fx.log1p10(c), *stats[c]).alias("value"))
                    for c in cols])
    return both.select("id", F.inline(arr))


def water_point_target_encoding(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Out-of-fold smoothed class rates of funder, installer, lga, ward and scheme_name."""
    cols = ["funder", "installer", "lga", "ward", "scheme_name"]
    train = pump_train(spark, data_dir)
    labels = pump_labels(spark, data_dir).withColumn("label", status_code()).select("id", "label")
    labelled = train.join(labels, "id", "inner")
    unlabelled = train.join(labels, "id", "left_anti")
    others = unlabelled.select("id", *cols).unionByName(pump_test(spark, data_dir).select("id", *cols))
    return fx.target_rates(labelled, others, "id", cols, "label", [0, 1, 2], folds=folds)


# ---------------------------------------------------------------- imputation


IMPUTE_COLUMNS = ["amount_tsh", "gps_height", "population", "longitude", "latitude", "construction_year"]


def water_point_iterative_imputation(spark: SparkSession, data_dir: str, rounds: int = 10, alpha: float = 1.0,
                                     tol: float = 1e-6) -> DataFrame:
    """Fill zero-or-null cells by round-robin ridge regressions on the other columns.

    Each regression is fitted from one aggregation of cross-products (a 7 x 7
    matrix per column, whatever the row count), solved on the driver, and
    applied as a column expression. Lineage is cut with a reliable checkpoint
    after every round.
    """
    from gristmill.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    cols = IMPUTE_COLUMNS
    raw = pump_train(spark, data_dir).select("id", *[F.col(c).cast("double").alias(c) for c in cols])
    miss = {c: f"_m_{c}" for c in cols}
    df = raw.select("id", *[F.col(c) for c in cols],
                    *[(F.col(c).isNull() | (F.col(c) == 0)).alias(miss[c]) for c in cols])
    means = df.agg(*[F.avg(F.when(~F.col(miss[c]), F.col(c))).alias(c) for c in cols]).first()
    df = df.select("id", *[F.when(F.col(miss[c]), F.lit(means[c] if means[c] is not None else 0.0))
                           .otherwise(F.col(c)).alias(c) for c in cols], *miss.values())
    df = df.checkpoint()
    for _ in range(rounds):
        df = df.select("*", *[F.col(c).alias(f"_p_{c}") for c in cols])
        for c in cols:
            others = [o for o in cols if o != c]
            known = df.where(~F.col(miss[c]))
            aggs = [F.count(F.lit(1)).alias("n"), F.sum(c).alias("sy")]
            aggs += [F.sum(o).alias(f"s_{o}") for o in others]
            aggs += [F.sum(F.col(o) * F.col(c)).alias(f"xy_{o}") for o in others]
            aggs += [F.sum(F.col(a) * F.col(b)).alias(f"xx_{a}_{b}") for i, a in enumerate(others)
                     for b in others[i:]]
            r = known.agg(*aggs).first()
            n = r["n"]
            if not n:
                continue
            mx = np.array([r[f"s_{o}"] / n for o in others])
            my = r["sy"] / n
            k = len(others)
            cxx = np.zeros((k, k))
            for i, a in enumerate(others):
                for j in range(i, k):
                    b = others[j]
                    cxx[i, j] = cxx[j, i] = r[f"xx_{a}_{b}"] - n * mx[i] * mx[j]
            cxy = np.array([r[f"xy_{o}"] - n * mx[i] * my for i, o in enumerate(others)])
            beta = np.linalg.solve(cxx + alpha * np.eye(k), cxy)
            intercept = my - float(mx @ beta)
            pred = F.lit(float(intercept))
            for b, o in zip(beta, others):
                pred = pred + F.lit(float(b)) * F.col(o)
            df = df.withColumn(c, F.when(F.col(miss[c]), pred).otherwise(F.col(c)))
        df = df.checkpoint()
        change = df.agg(F.greatest(*[F.max(F.abs(F.col(c) - F.col(f"_p_{c}"))) for c in cols])).first()[0]
        df = df.drop(*[f"_p_{c}" for c in cols])
        if tol > 0 and (change or 0.0) < tol:
            break
    return df.select("id", *cols)


# ---------------------------------------------------------------- reference queries

WATER_POINT_NULL_COUNTS_SQL = """
UNPIVOT (SELECT {cols} FROM pump_train) ON COLUMNS(*) INTO NAME "column" VALUE nulls
"""

WATER_POINT_VALUE_COUNTS_SQL = """
SELECT funder AS value, count(*) AS n,
       (row_number() OVER (ORDER BY count(*) DESC, funder ASC))::INTEGER AS rank
FROM pump_train WHERE funder IS NOT NULL GROUP BY funder
"""

WATER_POINT_RECORDS_UNION_SQL = """
SELECT id, 'train' AS source, funder, construction_year, date_recorded FROM pump_train
UNION ALL
SELECT id, 'test' AS source, funder, construction_year, date_recorded FROM pump_test
"""

WATER_POINT_TRAIN_VALIDATION_SPLIT_SQL = """
WITH ids AS (
  SELECT DISTINCT t.id FROM pump_train t JOIN pump_labels l ON t.id = l.id
), ranked AS (
  SELECT id, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || id::VARCHAR), 1, 13))::BIGINT
                                         / 4503599627370496.0, id) - 1 AS pos,
         count(*) OVER () AS n
  FROM ids
)
SELECT id, CASE WHEN pos < floor(0.9 * n) THEN 'train' ELSE 'validation' END AS split FROM ranked
"""

WATER_POINT_YEAR_HISTOGRAM_SQL = """
WITH lab AS (SELECT DISTINCT id, status_group FROM pump_labels),
rows AS (
  SELECT l.status_group, CASE WHEN t.construction_year <= 0 THEN 1950 ELSE t.construction_year END AS y
  FROM pump_train t JOIN lab l ON t.id = l.id
),
counts AS (
  SELECT status_group, least(floor((y - 1950) / 6.0)::INTEGER + 1, 10) AS bin, count(*) AS n
  FROM rows WHERE y BETWEEN 1950 AND 2010 GROUP BY ALL
),
grid AS (
  SELECT s.status_group, b.bin FROM (VALUES ('functional'), ('functional needs repair'), ('non functional'))
    s(status_group), range(1, 11) b(bin)
)
SELECT g.status_group, g.bin::INTEGER AS bin, (1950 + 6.0 * (g.bin - 1))::DOUBLE AS lo,
       (1950 + 6.0 * g.bin)::DOUBLE AS hi,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON g.status_group = c.status_group AND g.bin = c.bin
"""

WATER_POINT_LETTER_VALUES_SQL = """
WITH lab AS (SELECT DISTINCT id, status_group FROM pump_labels),
rows AS (SELECT l.status_group, t.* FROM pump_train t JOIN lab l ON t.id = l.id),
long AS (
  UNPIVOT (SELECT status_group, amount_tsh::DOUBLE AS amount_tsh, gps_height::DOUBLE AS gps_height,
                  population::DOUBLE AS population, longitude::DOUBLE AS longitude,
                  latitude::DOUBLE AS latitude, construction_year::DOUBLE AS construction_year FROM rows)
  ON amount_tsh, gps_height, population, longitude, latitude, construction_year
  INTO NAME "column" VALUE v
),
q AS (
  SELECT "column", status_group,
         quantile_cont(v, [0.5, 0.5, 0.25, 0.75, 0.125, 0.875, 0.0625, 0.9375]) AS q
  FROM long GROUP BY "column", status_group
)
SELECT "column", status_group, level::INTEGER AS level, q[2 * level - 1] AS lower, q[2 * level] AS upper
FROM q, range(1, 5) r(level)
"""

WATER_POINT_LABEL_PROFILE_SQL = """
WITH lab AS (SELECT DISTINCT id, status_group FROM pump_labels),
rows AS (SELECT l.status_group AS status, t.* FROM pump_train t JOIN lab l ON t.id = l.id),
long AS (
  SELECT * FROM (
    SELECT status, {string_cols}, lower(public_meeting::VARCHAR) AS public_meeting,
           lower(permit::VARCHAR) AS permit FROM rows)
  UNPIVOT INCLUDE NULLS (value FOR "column" IN ({string_cols}, public_meeting, permit))
)
SELECT "column", value, status AS status_group, count(*) AS n FROM long GROUP BY ALL
"""

WATER_POINT_ONE_HOT_SQL = """
WITH both_ AS (
  SELECT id, {cols} FROM pump_train UNION ALL SELECT id, {cols} FROM pump_test
),
levels AS ({levels}),
long AS (SELECT * FROM both_ UNPIVOT INCLUDE NULLS (v FOR col IN ({cols})))
SELECT l.id, lv.col || '_' || lv.level AS feature,
       CASE WHEN l.v = lv.level THEN 1 ELSE 0 END::INTEGER AS indicator
FROM long l JOIN levels lv ON l.col = lv.col
"""

WATER_POINT_ROBUST_SCALING_SQL = """
WITH both_ AS (
  SELECT id, amount_tsh::DOUBLE AS amount_tsh, population::DOUBLE AS population,
         gps_height::DOUBLE AS gps_height, 'train' AS s FROM pump_train
  UNION ALL
  SELECT id, amount_tsh::DOUBLE, population::DOUBLE, gps_height::DOUBLE, 'test' FROM pump_test
),
long AS (
  SELECT id, s, "column", CASE WHEN x > -1 THEN log10(x + 1) END AS x
  FROM (UNPIVOT both_ ON amount_tsh, population, gps_height INTO NAME "column" VALUE x)
),
st AS (
  SELECT "column", quantile_cont(x, 0.5) AS med,
         CASE WHEN quantile_cont(x, 0.75) - quantile_cont(x, 0.25) = 0 THEN 1
              ELSE quantile_cont(x, 0.75) - quantile_cont(x, 0.25) END AS iqr
  FROM long WHERE s = 'train' GROUP BY "column"
)
SELECT l.id, l."column", (l.x - st.med) / st.iqr AS value FROM long l JOIN st USING ("column")
"""

WATER_POINT_FEATURE_TABLE_SQL = """
WITH lab AS (
  SELECT id, CASE min(status_group) WHEN 'functional' THEN 2 WHEN 'functional needs repair' THEN 1
             WHEN 'non functional' THEN 0 END::INTEGER AS label
  FROM pump_labels GROUP BY id
),
recs AS (
  SELECT *, 'train' AS split FROM pump_train UNION ALL BY NAME SELECT *, 'test' AS split FROM pump_test
),
{top_ctes},
st AS (
  SELECT quantile_cont(population::DOUBLE, 0.5) AS pop_med,
         quantile_cont(gps_height::DOUBLE, 0.5) AS gps_med,
         avg(longitude) AS lon_mean,
         avg(CASE WHEN construction_year <> 0
                  THEN year(strptime(date_recorded, '%Y-%m-%d')) - construction_year END) AS tenure_mean
  FROM pump_train
)
SELECT r.id, r.split, lab.label,
       {collapsed},
       coalesce(lower(r.public_meeting::VARCHAR), 'unknown') AS public_meeting,
       coalesce(lower(r.permit::VARCHAR), 'unknown') AS permit,
       CASE WHEN r.population = 0 THEN st.pop_med ELSE r.population::DOUBLE END AS population,
       CASE WHEN r.gps_height = 0 THEN st.gps_med ELSE r.gps_height::DOUBLE END AS gps_height,
       CASE WHEN r.longitude = 0 THEN st.lon_mean ELSE r.longitude END AS longitude,
       CASE WHEN r.construction_year >= 2010 THEN '10s'
            WHEN r.construction_year >= 2000 THEN '00s'
            WHEN r.construction_year >= 1990 THEN '90s'
            WHEN r.construction_year >= 1980 THEN '80s'
            WHEN r.construction_year >= 1970 THEN '70s'
            WHEN r.construction_year >= 1960 THEN '60s' ELSE 'unknown' END AS decade,
       CASE WHEN r.construction_year = 0 THEN st.tenure_mean
            ELSE (year(strptime(r.date_recorded, '%Y-%m-%d')) - r.construction_year)::DOUBLE END AS tenure,
       (DATE '2013-12-03' - strptime(r.date_recorded, '%Y-%m-%d')::DATE)::INTEGER AS days_since,
       CASE WHEN r.amount_tsh > -1 THEN log10(r.amount_tsh + 1) END AS amount_log
FROM recs r LEFT JOIN lab ON r.id = lab.id CROSS JOIN st
"""


def _feature_table_sql() -> str:
    ctes, cols = [], []
    for c in COLLAPSED:
        ctes.append(f"top_{c} AS (SELECT {c} AS v FROM pump_train WHERE {c} IS NOT NULL "
                    f"GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 5)")
        cols.append(f"CASE WHEN r.{c} IN (SELECT v FROM top_{c}) THEN replace(lower(r.{c}), ' ', '_') "
                    f"ELSE 'other' END AS {c}")
    return WATER_POINT_FEATURE_TABLE_SQL.format(top_ctes=",\n".join(ctes), collapsed=",\n       ".join(cols))


def reference_sql() -> dict[str, str]:
    """DuckDB statements stating what the exact water-point queries return."""
    null_cols = ", ".join(f'count(*) - count("{c}") AS "{c}"' for c in PUMP_COLUMNS)
    string_cols = ", ".join(c for c in PUMP_STRING_COLUMNS if c not in FREE_TEXT)
    levels = " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS col, {c} AS level FROM pump_train WHERE {c} IS NOT NULL"
                                for c in ONE_HOT_COLUMNS)
    return {
        "water_point_null_counts": WATER_POINT_NULL_COUNTS_SQL.format(cols=null_cols),
        "water_point_value_counts": WATER_POINT_VALUE_COUNTS_SQL,
        "water_point_records_union": WATER_POINT_RECORDS_UNION_SQL,
        "water_point_train_validation_split": WATER_POINT_TRAIN_VALIDATION_SPLIT_SQL,
        "water_point_year_histogram": WATER_POINT_YEAR_HISTOGRAM_SQL,
        "water_point_letter_values": WATER_POINT_LETTER_VALUES_SQL,
        "water_point_label_profile": WATER_POINT_LABEL_PROFILE_SQL.format(string_cols=string_cols),
        "water_point_one_hot": WATER_POINT_ONE_HOT_SQL.format(cols=", ".join(ONE_HOT_COLUMNS), levels=levels),
        "water_point_robust_scaling": WATER_POINT_ROBUST_SCALING_SQL,
        "water_point_feature_table": _feature_table_sql(),
    }
