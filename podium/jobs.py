"""Runnable jobs: each takes a session and the folder holding the input tables
(``entry_rows``, ``entry_lines``, ``noc_codes`` as Parquet) and returns its
result as a DataFrame.

Jobs over the star model share one stored import per session and input
folder: the first such job imports into the shared work folder (see
:mod:`podium.session`) and later jobs read the stored tables. Parameters not
given default to the values the report uses, or, where the report names a
country, code or city of its own data, to the leading one of the input.
"""

from __future__ import annotations

import hashlib
import inspect
import os
import threading
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schema
from podium.functions import labels
from podium.operators import rows
from podium.plans import audits, changes, checks, cohorts, constraints, dispersion, exports, importing, lines, medals, model, people, periods, report, standings, suggestions, trends
from podium.plans.importing import import_and_normalize as run_import
from podium.plans.importing import COUNTS, import_model, load_model, store_lookup
from podium.plans.model import Model
from podium.plans.refresh import refresh_model
from podium.session import canonical_path, input_tag, work_path
from podium.sources.sinks import files_fingerprint, new_version_path, version_paths
from podium.sources.delivered import entry_line_rejects as parse_rejects
from podium.sources.delivered import store_entry_lines
from podium.sources.tables import read_entry_lines, read_entry_rows, read_host_cities, read_noc_codes, table_path

# Parameters used when a job is run without its own.
NAME_PREFIX = "Jaka"
WEIGHT_SLICE_OFFSET = 100
TREND_CODES = 5
HOST_EDITION = (1992, "Winter")

_models: dict[tuple[str, str, str], Model] = {}
_lock = threading.Lock()


@lru_cache
def builder_tag() -> str:
    """A short digest of the code that decides what a stored model holds."""
    code = "".join(map(inspect.getsource, (model, importing, labels, rows, schema)))
    return hashlib.sha1(code.encode()).hexdigest()[:8]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_entry_rows(spark, data_dir)


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_noc_codes(spark, data_dir)


def _purged(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.purge_entries(_raw(spark, data_dir))


def stored_model(spark: SparkSession, data_dir: str) -> Model:
    """The imported model of an input folder. It is imported once and reused,
    in later sessions too, while the input files and the code that builds it
    are unchanged: the files are listed on every call, and the model's folder
    is named for a digest of that listing and of the code."""
    inputs = files_fingerprint(spark, table_path(data_dir, "entry_rows"), table_path(data_dir, "noc_codes"))
    key = (spark.sparkContext.applicationId, canonical_path(data_dir), inputs)
    with _lock:
        if key not in _models:
            path = work_path(spark, "model", input_tag(data_dir), f"{inputs[:16]}-{builder_tag()}")
            if version_paths(spark, path, marker=f"{COUNTS}/_SUCCESS"):
                _models[key] = load_model(spark, path)
            else:
                _models[key] = import_model(_raw(spark, data_dir), _lookup(spark, data_dir), path, audit=False)
        return _models[key]


def leading_country(m: Model) -> str | None:
    """The non-NULL country with the most entries (ties: smaller name)."""
    row = report.modal_country_overall(m).first()
    return row["country"] if row else None


def host_city(m: Model, year: int, season: str) -> str | None:
    """The chosen host city of one edition."""
    row = m.edition.where((F.col("year") == year) & (F.col("season") == season)).select("city").first()
    return row["city"] if row else None


def _cohort(m: Model, country: str | None, sport: str) -> cohorts.Cohort:
    return cohorts.Cohort(leading_country(m) if country is None else country, sport)


def _scope(m: Model, codes: Sequence[str] | None, seasons: Sequence[str], years: Sequence[int]) -> trends.Scope:
    return trends.Scope(tuple(trends.leading_codes(m, TREND_CODES) if codes is None else codes), tuple(seasons), tuple(years))


# Import and normalisation.


def import_and_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_import(_raw(spark, data_dir), _lookup(spark, data_dir), work_path(spark, "import", input_tag(data_dir)))


def purge_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _purged(spark, data_dir)


def backfill_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the lookup and appends the codes it lacks; returns the stored rows."""
    folder = new_version_path(work_path(spark, "lookup", input_tag(data_dir)))
    return store_lookup(_lookup(spark, data_dir), _purged(spark, data_dir), folder)


def build_team(spark: SparkSession, data_dir: str) -> DataFrame:
    purged = _purged(spark, data_dir)
    return model.build_team(purged, model.backfill_lookup(_lookup(spark, data_dir), purged))


def build_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_edition(_purged(spark, data_dir))


def build_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    purged = _purged(spark, data_dir)
    return model.build_athlete(purged, rows.sort_slices(purged, _raw(spark, data_dir).count()))


def classify_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.classify_gender(_raw(spark, data_dir))


def build_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_contest(_purged(spark, data_dir))


def build_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    purged = _purged(spark, data_dir)
    return model.build_participation(purged, model.build_contest(purged))


def dropped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    m = stored_model(spark, data_dir)
    return model.dropped_entries(_purged(spark, data_dir), m.contest, m.rows.get("contest"))


# Loading delivered lines and the lookup.


def load_entry_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed staging table and the quarantine; returns the stored rows."""
    root = work_path(spark, "load", input_tag(data_dir))
    return store_entry_lines(
        read_entry_lines(spark, data_dir), os.path.join(root, "staging"), os.path.join(root, "quarantine")
    )


def entry_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rejects(read_entry_lines(spark, data_dir))


def load_noc_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.lookup_with_notes(_lookup(spark, data_dir))


def incremental_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh keeps its staging and model in a folder of this session:
    the first call imports, later calls merge only what is new, and import
    again when the loaded entries or the lookup changed."""
    loaded = files_fingerprint(spark, table_path(data_dir, "entry_rows"))
    folder = work_path(spark, "refresh", input_tag(data_dir), spark.sparkContext.applicationId)
    return refresh_model(_raw(spark, data_dir), read_entry_lines(spark, data_dir), _lookup(spark, data_dir), folder, loaded)


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the delivered lines and writes the rows that they add to and remove
    from each table of the stored model."""
    root = work_path(spark, "changes", input_tag(data_dir))
    new_rows = store_entry_lines(read_entry_lines(spark, data_dir), os.path.join(root, "staging"), os.path.join(root, "quarantine"))
    before = stored_model(spark, data_dir)
    return changes.refresh_changes(before, _raw(spark, data_dir), new_rows, _lookup(spark, data_dir), os.path.join(root, "changes"))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the model without the rows that break a key, link or value rule,
    and those rows beside it."""
    return constraints.enforce_constraints(stored_model(spark, data_dir), work_path(spark, "constrained", input_tag(data_dir)))


# Exports.


def export_model_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.export_model_csv(stored_model(spark, data_dir), work_path(spark, "export", input_tag(data_dir), "model"))


def export_medal_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "export", input_tag(data_dir), "medal_table")
    return exports.export_medal_table_csv(stored_model(spark, data_dir), path)


def edition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_path(spark, "export", input_tag(data_dir), "edition_report")
    return exports.edition_report(stored_model(spark, data_dir), path)


# Audits.


def suggest_code_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return suggestions.suggest_code_matches(_purged(spark, data_dir), _lookup(spark, data_dir))


def likely_double_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.likely_double_athletes(stored_model(spark, data_dir).athlete, _purged(spark, data_dir))


def audit_lookup_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_lookup_codes(_purged(spark, data_dir), _lookup(spark, data_dir))


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_primary_keys(stored_model(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_foreign_keys(stored_model(spark, data_dir))


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_domains(stored_model(spark, data_dir))


def audit_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_column_limits(_raw(spark, data_dir), _lookup(spark, data_dir))


# Profiling and sanity counts.


def file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.file_profile(read_entry_lines(spark, data_dir))


def line_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.line_matches(read_entry_lines(spark, data_dir), NAME_PREFIX)


def non_ascii_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.non_ascii_lines(read_entry_lines(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.table_shape(_raw(spark, data_dir), _lookup(spark, data_dir))


def count_present_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.count_present_codes(model.backfill_lookup(_lookup(spark, data_dir), _purged(spark, data_dir)))


def count_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.count_athletes(_purged(spark, data_dir))


def count_golds(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.count_golds(_purged(spark, data_dir))


def count_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.count_name_prefix(_purged(spark, data_dir), NAME_PREFIX)


def import_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    full_lookup = model.backfill_lookup(_lookup(spark, data_dir), _purged(spark, data_dir))
    return checks.import_checks(_purged(spark, data_dir), full_lookup, NAME_PREFIX)


def table_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.table_volumes(stored_model(spark, data_dir))


# Medal tables and counts.


def entries_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.entries_by_country(stored_model(spark, data_dir))


def golds_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.golds_by_country(stored_model(spark, data_dir))


def medals_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.medals_by_country(stored_model(spark, data_dir))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.country_summary(stored_model(spark, data_dir))


def medal_table_by_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.medal_table_by_colour(stored_model(spark, data_dir))


def athlete_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.athlete_careers(stored_model(spark, data_dir))


def medal_standings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.medal_standings_history(stored_model(spark, data_dir))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.host_advantage(stored_model(spark, data_dir), read_host_cities(spark, data_dir))


def parameter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return standings.parameter_choices(stored_model(spark, data_dir))


def golds_by_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.golds_by_athlete(stored_model(spark, data_dir))


def medals_at_host_city(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    m = stored_model(spark, data_dir)
    return medals.medals_at_host_city(m, host_city(m, *HOST_EDITION) if city is None else city)


def country_switchers(spark: SparkSession, data_dir: str, country: str | None = None) -> DataFrame:
    m = stored_model(spark, data_dir)
    return medals.country_switchers(m, leading_country(m) if country is None else country)


def golds_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.golds_by_age(stored_model(spark, data_dir))


def veteran_medals_by_sport(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.veteran_medals_by_sport(stored_model(spark, data_dir))


def contests_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.contests_by_edition(stored_model(spark, data_dir))


def medals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return medals.medals_by_year(stored_model(spark, data_dir))


# Cohorts.


def cohort_mean_age(spark: SparkSession, data_dir: str, country: str | None = None, sport: str = cohorts.Cohort.sport) -> DataFrame:
    m = stored_model(spark, data_dir)
    return cohorts.cohort_mean_age(m, _cohort(m, country, sport))


def cohort_regulars(spark: SparkSession, data_dir: str, country: str | None = None, sport: str = cohorts.Cohort.sport) -> DataFrame:
    m = stored_model(spark, data_dir)
    return cohorts.cohort_regulars(m, _cohort(m, country, sport))


def cohort_edition_chains(spark: SparkSession, data_dir: str, country: str | None = None, sport: str = cohorts.Cohort.sport) -> DataFrame:
    m = stored_model(spark, data_dir)
    return cohorts.cohort_edition_chains(m, _cohort(m, country, sport))


def cohort_streaks(spark: SparkSession, data_dir: str, country: str | None = None, sport: str = cohorts.Cohort.sport) -> DataFrame:
    m = stored_model(spark, data_dir)
    return cohorts.cohort_streaks(m, _cohort(m, country, sport))


def cohort_by_height(spark: SparkSession, data_dir: str, country: str | None = None, sport: str = cohorts.Cohort.sport) -> DataFrame:
    m = stored_model(spark, data_dir)
    return cohorts.cohort_by_height(m, _cohort(m, country, sport))


# Descriptive statistics.


def top_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_athletes(stored_model(spark, data_dir))


def top_athletes_sex_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_athletes_sex_share(stored_model(spark, data_dir))


def top_athletes_mean_height(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_athletes_mean_height(stored_model(spark, data_dir))


def age_summary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.age_summary_by_country(stored_model(spark, data_dir))


def top_countries_by_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_countries_by_entries(stored_model(spark, data_dir))


def modal_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.modal_country(stored_model(spark, data_dir))


def mean_age_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.mean_age_comparison(stored_model(spark, data_dir))


def mean_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.mean_weight_comparison(stored_model(spark, data_dir))


def sorted_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.sorted_weights(stored_model(spark, data_dir))


def weight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.weight_count(stored_model(spark, data_dir))


def weight_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.weight_slice(stored_model(spark, data_dir), WEIGHT_SLICE_OFFSET)


def median_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.median_weight(stored_model(spark, data_dir))


def top_countries_by_medals(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.top_countries_by_medals(stored_model(spark, data_dir))


# Trends.


def trend_athletes(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_athletes(m, _scope(m, codes, seasons, years))


def trend_medalists(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_medalists(m, _scope(m, codes, seasons, years))


def trend_women(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_women(m, _scope(m, codes, seasons, years))


def trend_women_medalists(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_women_medalists(m, _scope(m, codes, seasons, years))


def trend_women_share(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_women_share(m, _scope(m, codes, seasons, years))


def trend_women_medal_rate(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_women_medal_rate(m, _scope(m, codes, seasons, years))


def trend_medalist_women_share(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_medalist_women_share(m, _scope(m, codes, seasons, years))


def trend_matrix(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_matrix(m, _scope(m, codes, seasons, years))


def trend_report(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None,
    seasons: Sequence[str] = trends.Scope.seasons, years: Sequence[int] = trends.Scope.years,
) -> DataFrame:
    m = stored_model(spark, data_dir)
    return trends.trend_report(m, _scope(m, codes, seasons, years))


def approx_distinct_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_distinct_athletes(stored_model(spark, data_dir))


def approx_median_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_median_weight(stored_model(spark, data_dir))


def measure_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispersion.measure_dispersion(stored_model(spark, data_dir))


def approx_athletes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores yearly athlete sketches and estimates every period from them."""
    sketches = periods.store_yearly_sketches(stored_model(spark, data_dir), work_path(spark, "sketches", input_tag(data_dir)))
    return periods.athletes_by_period(sketches)
