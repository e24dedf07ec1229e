"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Jobs that the pipeline defines as writing stage tables run through a
:class:`MarketPipeline` with a fresh workspace; report jobs compute lazily from
the stages they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abode.config import CORE_COLUMNS, COMPLETENESS_FEATURES, DATASETS, LISTINGS, SOLD
from abode.operators import approx, combine as comb, features as feat, outliers as outl
from abode.operators import profile as prof, quality as qual, rates as rt, spatial as spat
from abode.operators import summaries as summ
from abode.operators.quality import QUALITY_FLAGS
from abode.plans.pipeline import MarketPipeline, monthly_preview_of
from abode.plans.workspace import Workspace
from abode.sources import boundaries, feed, landed
from abode.sources.rates import rates_scan
from abode.sources.tables import read_table


def _both(fn) -> DataFrame:
    out = None
    for ds in ("sold", "listings"):
        df = fn(ds)
        out = df if out is None else out.unionByName(df)
    return out


def _lazy(spark, data_dir) -> MarketPipeline:
    """A pipeline that keeps stages as lazy plans (for report jobs)."""
    return MarketPipeline(spark, data_dir, write=False)


# Landed files

def select_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.select_monthly_files(read_table(spark, data_dir, "landed_files"))


def check_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    coverage = landed.month_coverage(read_table(spark, data_dir, "landed_files"))
    landed.assert_month_coverage(coverage)
    return coverage


# Combine

def combine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"combine"}).combined("listings")


def combine_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"combine"}).combined("sold")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(p.ingest_counts)


def repeated_column_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    rows = comb.chosen_rows(p.extract("listings"), p.chosen("listings"), LISTINGS)
    report = comb.repeated_column_mismatches(rows)
    differing = report.where(F.col("mismatch_rows") > 0).collect()
    if differing:
        import warnings
        warnings.warn("repeated listing columns differ from their first copy: "
                      + ", ".join(f"{r.copy_column} ({r.mismatch_rows} rows)" for r in differing))
    return report


def property_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)

    def one(ds):
        spec = DATASETS[ds]
        chosen = landed.chosen_files(p.landed_files, spec, None, None)
        return comb.property_type_share(comb.chosen_rows(p.extract(ds), chosen, spec), ds)
    return _both(one)


def validated_residential(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)

    def one(ds):
        table = p.workspace.write(comb.validated_rows(p.combined(ds)), f"profile/{ds}_validated")
        return table.select(F.lit(ds).alias("dataset"), "ListingKey", "source_file", "PropertyType")
    return _both(one)


# Rates

def rates_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates_scan(read_table(spark, data_dir, "weekly_rates"))


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.monthly_rates(rates_scan(read_table(spark, data_dir, "weekly_rates")))


def rates_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lazy(spark, data_dir).rates_in_use()


def months_without_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: rt.months_without_rate(p.month_counts(ds), p.monthly_rates, ds))


def rate_join_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: rt.rate_join_violations(p.month_counts(ds), p.monthly_rates, ds))


def _enrich(spark, data_dir, ds) -> DataFrame:
    p = MarketPipeline(spark, data_dir, write={"rates"})
    out = p.enriched(ds)
    p.workspace.write(p.rates_in_use(), "rates/monthly_rates_in_use")
    return out


def enrich_rates_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich(spark, data_dir, "sold")


def enrich_rates_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enrich(spark, data_dir, "listings")


def rate_join_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: rt.rate_join_summary(p.combined(ds), p.enriched(ds), DATASETS[ds]))


def sold_monthly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return summ.sold_monthly_market(_lazy(spark, data_dir).enriched("sold"))


# Cleaning

def quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: qual.add_quality_flags(qual.coerce_types(p.enriched(ds))).select(
        F.lit(ds).alias("dataset"), "ListingKey", "source_file", *QUALITY_FLAGS))


CLEAN_COLUMNS = ("source_file", *CORE_COLUMNS, *QUALITY_FLAGS)


def clean_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"clean"}).cleaned("sold").select(*CLEAN_COLUMNS)


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"clean"}).cleaned("listings").select(*CLEAN_COLUMNS)


def _cleaning_report(spark, data_dir, report) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: report(p.cleaning(ds)))


def date_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.date_conversion_report)


def numeric_conversion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.numeric_conversion_report)


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.flag_summary)


def geo_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.geo_flag_report)


def column_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.column_drop_report)


def cleaning_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.cleaning_rule_report)


def cleaning_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cleaning_report(spark, data_dir, qual.cleaning_row_summary)


# School districts

def unified_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return boundaries.assert_not_empty(boundaries.unified_districts(read_table(spark, data_dir, "district_features")))


DISTRICT_COLUMNS = ("ListingKey", "source_file", "Latitude", "Longitude", "UnifiedSchoolDistrict",
                    "UnifiedSchoolDistrictCounty")


def assign_districts_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"districts"}).districted("sold").select(*DISTRICT_COLUMNS)


def assign_districts_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"districts"}).districted("listings").select(*DISTRICT_COLUMNS)


def district_mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: spat.district_mapping_summary(p.districted(ds), ds))


def top_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: spat.top_districts(p.districted(ds), ds))


# Outliers

OUTLIER_COLUMNS = ("ListingKey", "source_file", "ClosePrice", "LivingArea", "DaysOnMarket",
                   "ClosePrice_iqr_outlier_flag", "LivingArea_iqr_outlier_flag",
                   "DaysOnMarket_iqr_outlier_flag", "any_iqr_outlier_flag")


def outlier_filter_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"outliers"}).outliers("sold")[0].select(*OUTLIER_COLUMNS)


def outlier_filter_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"outliers"}).outliers("listings")[0].select(*OUTLIER_COLUMNS)


def iqr_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: outl.iqr_thresholds(p.outliers(ds)[2], ds, spark))


def outlier_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: outl.outlier_flag_summary(p.outliers(ds)[0], ds))


def before_after_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: outl.before_after_medians(p.outliers(ds)[2], ds, spark))


# Features and summaries

FEATURE_OUTPUT = ("ListingKey", "source_file", *[c for c in feat.FEATURE_COLUMNS if c != "UnifiedSchoolDistrict"],
                  "UnifiedSchoolDistrict")


def engineer_features_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"features"}).engineered("sold").select(*FEATURE_OUTPUT)


def engineer_features_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"features"}).engineered("listings").select(*FEATURE_OUTPUT)


def feature_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _lazy(spark, data_dir)
    return _both(lambda ds: feat.feature_completeness(p.engineered(ds), ds, COMPLETENESS_FEATURES))


def market_summaries_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"summaries"}).summaries("sold")


def market_summaries_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir, write={"summaries"}).summaries("listings")


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_preview_of(_lazy(spark, data_dir))


def end_to_end_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return MarketPipeline(spark, data_dir).run_all()


# Profile of the combined tables

def _combined(spark, data_dir):
    p = _lazy(spark, data_dir)
    return p, {ds: p.combined(ds) for ds in ("sold", "listings")}


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    _, c = _combined(spark, data_dir)
    return _both(lambda ds: prof.null_profile(c[ds], ds))


def high_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.high_missing_report(null_profile(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, c = _combined(spark, data_dir)
    return _both(lambda ds: prof.numeric_summary(c[ds], ds))


def extreme_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    _, c = _combined(spark, data_dir)
    return _both(lambda ds: prof.extreme_outlier_report(c[ds], ds))


def histogram_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    _, c = _combined(spark, data_dir)
    return _both(lambda ds: prof.histogram_bins(c[ds], ds))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    _, c = _combined(spark, data_dir)
    return _both(lambda ds: prof.boxplot_stats(c[ds], ds))


def field_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column's group; the number of columns per group is written beside it."""
    _, c = _combined(spark, data_dir)
    groups = _both(lambda ds: prof.field_groups(c[ds], ds))
    Workspace(spark, name="field-groups").write(prof.field_group_counts(groups), "column_counts")
    return groups


def _sold(spark, data_dir) -> DataFrame:
    return _lazy(spark, data_dir).combined("sold")


def dom_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.dom_distribution(_sold(spark, data_dir))


def date_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.date_consistency_report(_sold(spark, data_dir))


def sale_to_list_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sale_to_list_report(_sold(spark, data_dir))


def county_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.county_price_report(_sold(spark, data_dir))


def top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.top_counties(_sold(spark, data_dir))


def profile_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    sold = _sold(spark, data_dir)
    return prof.metrics_long({"dom_distribution": prof.dom_distribution(sold),
                              "date_consistency_report": prof.date_consistency_report(sold),
                              "sale_to_list_report": prof.sale_to_list_report(sold)})


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p, c = _combined(spark, data_dir)
    share = property_type_share(spark, data_dir)
    return _both(lambda ds: prof.headline_metrics(c[ds], ds, share.where(F.col("dataset") == ds), ds == "sold"))


def validation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile stage: every report and the validated tables, written; returns the manifest."""
    p = _lazy(spark, data_dir)
    ws = p.workspace
    share = property_type_share(spark, data_dir)
    ws.write(share, "profile/property_type_share")
    for ds in ("sold", "listings"):
        c = p.combined(ds)
        ws.write(comb.validated_rows(c), f"profile/{ds}_validated")
        profile = prof.null_profile(c, ds)
        ws.write(profile, f"profile/{ds}_null_profile")
        ws.write(prof.high_missing_report(profile), f"profile/{ds}_high_missing")
        stats = prof.field_stats(c)
        ws.write(prof.numeric_summary(c, ds), f"profile/{ds}_numeric_summary")
        ws.write(prof.extreme_outlier_report(c, ds, stats=stats), f"profile/{ds}_extreme_outliers")
        ws.write(prof.histogram_bins(c, ds, stats=stats), f"profile/{ds}_histograms")
        ws.write(prof.boxplot_stats(c, ds, stats=stats), f"profile/{ds}_boxplots")
        groups = prof.field_groups(c, ds)
        ws.write(groups, f"profile/{ds}_field_groups")
        ws.write(prof.field_group_counts(groups), f"profile/{ds}_field_group_counts")
        ws.write(prof.headline_metrics(c, ds, share.where(F.col("dataset") == ds), ds == "sold"),
                 f"profile/{ds}_headline")
    sold = p.combined("sold")
    ws.write(prof.dom_distribution(sold), "profile/dom_distribution")
    ws.write(prof.date_consistency_report(sold), "profile/date_consistency")
    ws.write(prof.sale_to_list_report(sold), "profile/sale_to_list")
    ws.write(prof.county_price_report(sold), "profile/county_prices")
    ws.write(prof.top_counties(sold), "profile/top_counties")
    ws.write(profile_metrics_long(spark, data_dir), "profile/metrics_long")
    return ws.manifest()


# Approximate statistics

def approx_monthly_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_monthly_medians(_sold(spark, data_dir))


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_listings(_lazy(spark, data_dir).combined("listings"))


# Feed pages

def feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "feed_pages")
    ws = Workspace(spark, name="feed")
    out = ws.write(feed.feed_extract(pages), "feed/extract", partition_by=["dataset", "window_start"])
    without = ws.write(feed.pages_without_records(pages), "feed/pages_without_records")
    ws.write(without.groupBy("dataset").agg(F.count("*").alias("page_count")), "feed/pages_without_records_count")
    return out.select("page_id", "record_no", "dataset", "window_start", *feed.FEED_FIELDS)


def feed_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_typed_records(feed.feed_extract(read_table(spark, data_dir, "feed_pages")))


def feed_window_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = feed.feed_typed_records(feed.feed_extract(read_table(spark, data_dir, "feed_pages")))
    ws = Workspace(spark, name="feed")
    typed = ws.write(typed, "feed/typed")
    violations = ws.write(feed.feed_window_violations(typed), "feed/quarantine")
    keys = violations.select("page_id", "record_no").distinct()
    ws.write(typed.join(keys, ["page_id", "record_no"], "left_anti"), "feed/accepted")
    return violations


# Incremental tables

def monthly_append_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit every landed sold file in landing order into the per-month combined table."""
    from abode.streaming.incremental import MonthlyAppendTable
    ws = Workspace(spark, name="append")
    table = MonthlyAppendTable(spark, ws.location("sold"), SOLD)
    extract = read_table(spark, data_dir, "sold_extract")
    table.run(extract, read_table(spark, data_dir, "landed_files"))
    return table.table(extract.drop(*SOLD.combine_drop))


CURRENT_STATE_COLUMNS = ("ListingKey", "source_file")


def listing_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed listing file in landing order into the current-state table."""
    from abode.streaming.incremental import CurrentStateTable
    ws = Workspace(spark, name="current-state")
    table = CurrentStateTable(spark, ws.location("listings"), LISTINGS)
    extract = read_table(spark, data_dir, "listing_extract")
    table.run(extract, read_table(spark, data_dir, "landed_files"))
    out = table.table()
    rest = [c for c in out.columns if c not in CURRENT_STATE_COLUMNS]
    return out.select(*CURRENT_STATE_COLUMNS, *rest)
