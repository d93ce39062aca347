"""Whole jobs: read tables, run the operators, replace output tables, report.

Outputs are written with ``write_table`` (``saveAsTable``); every job returns
what it wrote, read back from the table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import affinity as af
from clicktrail.operators import attribution, cleaning, demand
from clicktrail.operators import funnel as fn
from clicktrail.operators import generate as gen
from clicktrail.operators import model as md
from clicktrail.operators import model_selection as ms
from clicktrail.operators import profile as pf
from clicktrail.operators import propensity as pp
from clicktrail.operators import recommend
from clicktrail.operators import sessions as ss
from clicktrail.schema import DEFAULT_TIMEOUT_MINUTES, EVENT_COLUMNS
from clicktrail.sources.tables import ensure_namespace, read_events, read_products, write_table


@dataclass
class SessionizeReport:
    table: DataFrame
    session_count: int
    summary: dict


def sessionize_job(spark: SparkSession, source_table: str, output_table: str,
                   inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> SessionizeReport:
    """Replace ``output_table`` with the sessions of ``source_table``; report count and summary."""
    sessions = ss.sessionize(read_events(spark, source_table), inactivity_minutes)
    count = write_table(sessions, output_table, "overwrite")
    written = spark.table(output_table)
    summary = ss.session_summary(written).first().asDict()
    return SessionizeReport(written, count, summary)


@dataclass
class AnalyticsReport:
    input_events: int
    sizes: DataFrame


def analytics_job(spark: SparkSession, events_table: str, funnel_output: str,
                  pairs_output: str) -> AnalyticsReport:
    """Count the events, then replace the funnel table and the product-pairs table.

    The events are read once and stored as distinct combinations of what both
    tables look at, with their number; repeated views by crawlers and heavy
    users collapse before they are shuffled.
    """
    day = F.to_date("event_timestamp").cast("timestamp_ntz").alias("event_timestamp")
    events = af.materialize(read_events(spark, events_table).groupBy(
        "user_id", "traffic_source", "device", day, "event_type", "product_id", "category").agg(F.count("*").alias("n")))
    input_events = events.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    funnel_rows = write_table(fn.funnel(events), funnel_output, "overwrite")
    pair_rows = write_table(af.product_pairs(events, ordered=False), pairs_output, "overwrite")
    sizes = spark.createDataFrame(
        [("funnel", funnel_rows), ("pairs", pair_rows)],
        T.StructType([T.StructField("output", T.StringType()),
                      T.StructField("row_count", T.LongType())]))
    return AnalyticsReport(input_events, sizes)


def train_purchase_model_job(spark: SparkSession, source_table: str, model_root: str,
                             model_name: str = md.DEFAULT_MODEL_NAME,
                             version: str = md.DEFAULT_VERSION) -> DataFrame:
    """Fit the ridge model on the purchases of ``source_table``, measure R^2 and store it.

    Fails, storing nothing, when there are no training rows or the version exists.
    """
    if md.version_exists(spark, model_root, model_name, version):
        raise FileExistsError(f"model {model_name} {version} already exists")
    train = md.purchase_training_set(read_events(spark, source_table))
    model = md.fit_purchase_model(train)
    score = md.model_r2(model, train).first()
    md.save_model(model, model_root, model_name, version, train.select("product_id", "category"), spark)
    return spark.createDataFrame(
        [(model_name, version, int(score.training_rows), score.r2)],
        "model_name string, version string, training_rows bigint, r2 double")


def model_store_roundtrip(spark: SparkSession, events: DataFrame, model_root: str,
                          model_name: str = md.DEFAULT_MODEL_NAME,
                          version: str = md.DEFAULT_VERSION) -> DataFrame:
    """Fit, store with a five-row input sample, load back by name and version, and score."""
    train = md.purchase_training_set(events)
    model = md.fit_purchase_model(train)
    md.save_model(model, model_root, model_name, version, train.select("product_id", "category"), spark)
    loaded = md.load_model(spark, model_root, model_name, version)
    sample_rows = md.load_sample(spark, model_root, model_name, version).count()
    r2 = md.model_r2(loaded, train).first().r2
    return spark.createDataFrame(
        [(model_name, version, int(sample_rows), r2)],
        "model_name string, version string, sample_rows bigint, r2 double")


def score_purchases_job(spark: SparkSession, source_table: str, model_root: str, output_table: str,
                        model_name: str = md.DEFAULT_MODEL_NAME,
                        version: str = md.DEFAULT_VERSION) -> DataFrame:
    """Score every purchase with a product using a stored model version; write the scores."""
    model = md.load_model(spark, model_root, model_name, version)
    rows = (
        read_events(spark, source_table)
        .where((F.col("event_type") == "purchase") & F.col("product_id").isNotNull())
        .select("event_id", "product_id", "category", "revenue")
    )
    write_table(md.predict_purchase_amount(model, rows), output_table, "overwrite")
    return spark.table(output_table)


def clean_events_job(spark: SparkSession, events_source: str, products_source: str, clean_table: str,
                     quarantine_table: str) -> DataFrame:
    """Replace the clean events table, and the table of rows set aside with their reason."""
    checked = af.materialize(cleaning.check_events(read_events(spark, events_source), read_products(spark, products_source)))
    write_table(checked.where("reason is null").select(*EVENT_COLUMNS), clean_table)
    write_table(checked.where("reason is not null"), quarantine_table)
    return spark.table(clean_table)


def recommend_products_job(spark: SparkSession, events_source: str, products_source: str, output_table: str,
                           k: int = 10) -> DataFrame:
    """Replace the recommendations table: for every buyer, the ``k`` products to offer next."""
    write_table(recommend.recommend_products(read_events(spark, events_source), read_products(spark, products_source), k), output_table)
    return spark.table(output_table)


def forecast_demand_job(spark: SparkSession, events_source: str, products_source: str, output_table: str,
                        as_of: dt.date) -> DataFrame:
    """Replace the forecasts table: purchases of every product to expect on the seven days from ``as_of`` on."""
    events = cleaning.clean_events(read_events(spark, events_source), read_products(spark, products_source))
    write_table(demand.forecast_demand(af.materialize(events.where("event_type = 'purchase'")), as_of), output_table)
    return spark.table(output_table)


def purchase_propensity_job(spark: SparkSession, events_source: str, products_source: str, model_root: str, output_table: str,
                            as_of: dt.datetime, horizon_days: int = 7, alpha: float = 1.0,
                            model_name: str = "PURCHASE_PROPENSITY", version: str = md.DEFAULT_VERSION) -> DataFrame:
    """Learn who buys within the horizon, store the model, and replace the table of every user's probability.

    Works on cleaned events. Fails, storing nothing, when the version exists or
    the training users do not include both buyers and others.
    """
    if md.version_exists(spark, model_root, model_name, version):
        raise FileExistsError(f"model {model_name} {version} already exists")
    events = cleaning.clean_events(read_events(spark, events_source), read_products(spark, products_source))
    events = af.materialize(events.where("user_id is not null").select("user_id", "event_timestamp", "event_type"))
    train = pp.propensity_training_set(events, as_of, horizon_days)
    weights = pp.fit_propensity(train, alpha)
    coefficients = spark.createDataFrame([(t, None, float(w), float(alpha)) for t, w in zip(pp.TERMS, weights)],
                                         "term string, category string, value double, alpha double")
    md.store_version(coefficients, model_root, model_name, version, train.drop("user_id"))
    write_table(pp.score_propensity(weights, events, as_of), output_table)
    return spark.table(output_table)


def select_purchase_model_job(spark: SparkSession, events_source: str, products_source: str, model_root: str,
                              model_name: str = md.DEFAULT_MODEL_NAME, version: str = md.DEFAULT_VERSION) -> DataFrame:
    """Compare purchase-amount models, store the best one, fitted on all rows, and return the comparison.

    The stored term of a model by price is ``price``. An existing version
    raises ``FileExistsError`` before any work is done.
    """
    if md.version_exists(spark, model_root, model_name, version):
        raise FileExistsError(f"model {model_name} {version} already exists")
    rows = ms.selection_set(read_events(spark, events_source), read_products(spark, products_source))
    moments = ms.fold_moments(rows)
    compared = ms.compare_models(moments)
    features, alpha = next((name, alpha) for name, alpha, *_, chosen in compared if chosen)
    best = md.ridge_from_moments(ms.merged(list(moments[features].values())), alpha)
    term = F.when(F.col("term") == "product_id", features).otherwise(F.col("term"))
    coefficients = best.coefficients(spark).withColumn("term", term).withColumn("alpha", F.lit(alpha))
    md.store_version(coefficients, model_root, model_name, version, rows.select(features, "category", "revenue"))
    return spark.createDataFrame(compared, "features string, alpha double, rmse double, r2 double, chosen boolean")


def attribute_conversions_job(spark: SparkSession, events_source: str, output_table: str,
                              inactivity_minutes: int = DEFAULT_TIMEOUT_MINUTES) -> DataFrame:
    """Replace ``output_table`` with each traffic source's part of the conversions and their revenue."""
    sessions = ss.sessionize(read_events(spark, events_source), inactivity_minutes)
    write_table(attribution.attribute_conversions(sessions), output_table)
    return spark.table(output_table)


def setup_event_tables(spark: SparkSession, database: str, anchor: dt.datetime,
                       n_products: int = 200, n_bursts: int = 6000, users: int = 1000,
                       days: int = 30) -> DataFrame:
    """Build and store stand-in ``products`` and ``web_events`` tables, then profile the events."""
    ensure_namespace(spark, f"{database}.products")
    products_table, events_table = f"{database}.products", f"{database}.web_events"
    write_table(gen.generate_products(spark, n_products), products_table, "overwrite")
    seeds = gen.generate_session_seeds(spark, anchor, n_bursts, users, days)
    events = gen.enrich_events(gen.expand_session_seeds(seeds, n_products), spark.table(products_table))
    events = events.withColumn("received_at", F.localtimestamp())
    write_table(events.select(*EVENT_COLUMNS), events_table, "overwrite")
    return pf.event_profile(spark.table(events_table))


def write_table_overwrite(events: DataFrame, table: str) -> tuple[DataFrame, int]:
    """Replace ``table`` with ``events`` twice (idempotent replace) and read it back."""
    write_table(events, table, "overwrite")
    count = write_table(events, table, "overwrite")
    return events.sparkSession.table(table), count


def write_table_append(events: DataFrame, table: str,
                       split_at: dt.datetime = dt.datetime(2026, 11, 16)) -> tuple[DataFrame, list[int]]:
    """Write the events before ``split_at`` as a new table, append the rest, read it back."""
    early = F.col("event_timestamp") < F.lit(split_at.isoformat(sep=" ")).cast("timestamp_ntz")
    counts = [write_table(events.where(early), table, "overwrite"),
              write_table(events.where(~early | F.col("event_timestamp").isNull()), table, "append")]
    return events.sparkSession.table(table), counts
