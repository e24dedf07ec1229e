"""The market pipeline: every stage in order, each written once and reused.

    landed files -> combine -> monthly rates -> clean -> school districts
                 -> IQR outliers -> features -> market summaries

A :class:`MarketPipeline` builds a stage the first time it is asked for,
writes its table and reports into the run's :class:`Workspace`, and hands the
written table to the next stage. Only manifests and one-row statistics reach
the Spark driver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from abode.config import COMPLETENESS_FEATURES, DATASETS
from abode.operators import combine as comb
from abode.operators import features as feat
from abode.operators import outliers as outl
from abode.operators import quality as qual
from abode.operators import rates as rt
from abode.operators import spatial as spat
from abode.operators import summaries as summ
from abode.plans.workspace import Workspace
from abode.sources import boundaries, landed
from abode.sources.rates import rates_scan
from abode.sources.tables import read_table
from abode.functions.local import rows_frame


class MarketPipeline:
    """Stages of the market pipeline over one data folder, written into one workspace."""

    STAGES = ("combine", "rates", "clean", "districts", "outliers", "features", "summaries")

    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None,
                 write=True):
        """``write`` is True (write every stage), False, or the set of stage names to write."""
        self.spark = spark
        self.data_dir = data_dir
        self.write_stages = set(self.STAGES) if write is True else set(write or ())
        self._ws = workspace
        self._memo: dict = {}
        #: Rows of the chosen files of each combined dataset.
        self.rows_in: dict[str, int] = {}

    @property
    def workspace(self) -> Workspace:
        if self._ws is None:
            self._ws = Workspace(self.spark, name="market", count_rows=True)
        return self._ws

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def writes(self, stage: str) -> bool:
        return stage in self.write_stages

    def _out(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        stage = name.split("/", 1)[0]
        return self.workspace.write(df, name, partition_by) if self.writes(stage) else df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    # Landed files and combine

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.table("landed_files")

    def chosen(self, ds: str) -> DataFrame:
        """Chosen files of the analysis range (collected once: one row per month); the range must be covered."""
        def build():
            rows = landed.chosen_files(self.landed_files, DATASETS[ds]).collect()
            landed.assert_months_present(ds, [r.year_month for r in rows])
            return rows_frame(self.spark, rows, "dataset string, year_month string, "
                                                    "chosen_file string, ignored_file string")
        return self._once(("chosen", ds), build)

    def extract(self, ds: str) -> DataFrame:
        return self.table(DATASETS[ds].table)

    def ingest_counts(self, ds: str) -> DataFrame:
        return self._once(("ingest", ds), lambda: comb.ingest_counts(self.extract(ds), self.chosen(ds), DATASETS[ds]))

    def combined(self, ds: str) -> DataFrame:
        """The combined Residential table, checked for row conservation as it is written."""
        def build():
            spec = DATASETS[ds]
            rows = comb.chosen_rows(self.extract(ds), self.chosen(ds), spec)
            if not self.writes("combine"):
                return comb.residential_rows(rows, spec)
            # Rows are counted on their way into the table, so the checks read no extract again.
            files, table = f"combine/{ds}_ingest_counts", f"combine/{ds}"
            counts = self.workspace.write(self.ingest_counts(ds), files).agg(
                F.sum("row_count").alias("rows"), F.sum("residential_rows").alias("kept")).collect()[0]
            union = Observation()
            out = self.workspace.write(comb.residential_rows(rows.observe(union, F.count(F.lit(1)).alias("rows")), spec), table)
            if union.get["rows"] != (counts["rows"] or 0):
                raise RuntimeError(f"{ds}: the union holds {union.get['rows']} rows, but its files hold {counts['rows']}")
            written = self.workspace.rows[table] if table in self.workspace.rows else out.count()
            if written != (counts["kept"] or 0):
                raise RuntimeError(f"{ds}: combined {written} rows, but files hold {counts['kept']} Residential rows")
            self.rows_in[ds] = union.get["rows"]
            return out
        return self._once(("combined", ds), build)

    # Rates

    @cached_property
    def weekly_rates(self) -> DataFrame:
        return rates_scan(self.table("weekly_rates"))

    @cached_property
    def monthly_rates(self) -> DataFrame:
        """The monthly rate table (one row per calendar month), planned over the weekly scan."""
        return rt.monthly_rates(self.weekly_rates)

    def month_counts(self, ds: str) -> DataFrame:
        return self._once(("month_counts", ds), lambda: rt.fact_month_counts(self.combined(ds), DATASETS[ds]))

    def enriched(self, ds: str) -> DataFrame:
        def build():
            spec = DATASETS[ds]
            df = rt.enrich_with_rates(self.combined(ds), self.monthly_rates, spec, check=True)
            return self._out(df, f"rates/{ds}")
        return self._once(("enriched", ds), build)

    def rates_in_use(self) -> DataFrame:
        months = None
        for ds in DATASETS:
            m = self.month_counts(ds).select("year_month")
            months = m if months is None else months.unionByName(m)
        return rt.rates_in_use(self.monthly_rates, months)

    # Cleaning

    def cleaning(self, ds: str) -> qual.CleaningResult:
        def build():
            result = qual.clean_dataset(self.enriched(ds), DATASETS[ds])
            if self.writes("clean"):
                ws = self.workspace
                ws.write(result.starter, f"clean/{ds}_starter")
                before, after = qual.cleaning_null_profiles(result)
                for name, rep in (("null_profile_before", before), ("null_profile_after", after),
                                  ("date_conversion", qual.date_conversion_report(result)),
                                  ("numeric_conversion", qual.numeric_conversion_report(result)),
                                  ("flag_summary", qual.flag_summary(result)),
                                  ("rule_report", qual.cleaning_rule_report(result)),
                                  ("row_summary", qual.cleaning_row_summary(result)),
                                  ("column_drops", qual.column_drop_report(result))):
                    ws.write(rep.coalesce(1), f"clean/{ds}_{name}")
            return result
        return self._once(("cleaning", ds), build)

    def cleaned(self, ds: str) -> DataFrame:
        return self._once(("cleaned", ds), lambda: self._out(self.cleaning(ds).final, f"clean/{ds}"))

    # School districts

    @cached_property
    def districts(self) -> DataFrame:
        return boundaries.assert_not_empty(boundaries.unified_districts(self.table("district_features")))

    @cached_property
    def district_index(self) -> spat.DistrictIndex:
        """The grid index of the districts, shared by both datasets (kept in executor memory)."""
        return spat.district_index(self.districts, cache=True)

    def districted(self, ds: str) -> DataFrame:
        def build():
            df = spat.assign_districts(self.cleaned(ds), self.district_index)
            out = self._out(df, f"districts/{ds}")
            if self.writes("districts"):
                self.workspace.write(spat.district_mapping_summary(out, ds), f"districts/{ds}_summary")
                self.workspace.write(spat.top_districts(out, ds), f"districts/{ds}_top")
            return out
        return self._once(("districted", ds), build)

    # Outliers

    def outlier_input(self, ds: str) -> DataFrame:
        """The district-enriched table if that stage ran or the outlier tables are written, else the cleaned table."""
        if ("districted", ds) in self._memo or self.writes("outliers"):
            return self.districted(ds)
        return self.cleaned(ds)

    def outliers(self, ds: str):
        """(flagged table, fences, stats) of the IQR rule over the whole input."""
        def build():
            src = self.outlier_input(ds)
            fences, rows = outl.iqr_fences(src)
            flagged = self._out(outl.add_outlier_flags(src, fences), f"outliers/{ds}_flagged")
            stats = outl.outlier_stats(flagged, fences, rows)
            if self.writes("outliers"):
                ws = self.workspace
                ws.write(flagged.where(~F.col("any_iqr_outlier_flag")), f"outliers/{ds}_filtered")
                ws.write(outl.iqr_thresholds(stats, ds, self.spark), f"outliers/{ds}_thresholds")
                ws.write(outl.outlier_flag_summary(flagged, ds), f"outliers/{ds}_flag_summary")
                ws.write(outl.before_after_medians(stats, ds, self.spark), f"outliers/{ds}_medians")
            return flagged, fences, stats
        return self._once(("outliers", ds), build)

    def filtered(self, ds: str) -> DataFrame:
        flagged = self.outliers(ds)[0]
        return flagged.where(~F.col("any_iqr_outlier_flag"))

    # Features and summaries

    def engineered(self, ds: str) -> DataFrame:
        def build():
            self.districted(ds)
            df = feat.engineer_features(self.filtered(ds), DATASETS[ds])
            return self._out(df, f"features/{ds}")
        return self._once(("engineered", ds), build)

    def summaries(self, ds: str) -> DataFrame:
        def build():
            eng = self.engineered(ds)
            metrics = summ.sold_metrics() if ds == "sold" else summ.listing_metrics("ClosePrice" in eng.columns)
            stacked = summ.market_summaries(eng, metrics)
            out = self._out(stacked, f"summaries/{ds}_stacked")
            if self.writes("summaries"):
                for level, _ in summ.LEVELS:
                    self.workspace.write(summ.level_table(out, level), f"summaries/{ds}_{level}")
                self.workspace.write(feat.feature_completeness(eng, ds, COMPLETENESS_FEATURES),
                                     f"features/{ds}_completeness")
            return out
        return self._once(("summaries", ds), build)

    def run_all(self) -> DataFrame:
        """Every stage for both datasets, then the monthly preview; returns the written-table manifest."""
        for ds in DATASETS:
            self.summaries(ds)
        self.workspace.write(self.rates_in_use(), "rates/monthly_rates_in_use")
        self.workspace.write(monthly_preview_of(self), "summaries/monthly_preview")
        return self.workspace.manifest()


def monthly_preview_of(p: MarketPipeline) -> DataFrame:
    sold = summ.monthly_preview(p.summaries("sold"), "sold", "sales_count", "median_close_price")
    lst = summ.monthly_preview(p.summaries("listings"), "listings", "listing_count", "median_list_price")
    return sold.unionByName(lst)


ROW_FLOW = (("combine", "combine/{}"), ("rates", "rates/{}"), ("clean", "clean/{}"), ("districts", "districts/{}"),
            ("outliers", "outliers/{}_filtered"))


def stage_row_flow(p: MarketPipeline) -> DataFrame:
    """Rows that every stage up to the outlier filter took in, passed on and removed, as counted while they were written."""
    rows = []
    for ds in DATASETS:
        p.outliers(ds)
        taken = p.rows_in[ds]
        for k, (stage, table) in enumerate(ROW_FLOW, 1):
            passed = p.workspace.rows[table.format(ds)]
            rows.append((ds, k, stage, taken, passed, taken - passed))
            taken = passed
    return rows_frame(p.spark, rows, "dataset string, stage_no int, stage string, rows_in bigint, rows_out bigint, rows_removed bigint")
