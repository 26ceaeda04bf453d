"""Runnable jobs: each takes a session and the folder holding the raw sources.

A job opens the session's catalogue for that folder (built once, shared by
the jobs of the session) and returns its result as a DataFrame.  Parameters
take the values the catalogue's reports use by default.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cinestar.context import lasting_path
from cinestar.context import new_scratch_dir as _scratch
from cinestar.plans import analytics as A
from cinestar.plans import dashboard as _D
from cinestar.plans import discovery as _F
from cinestar.plans import gold_update as _G
from cinestar.plans import history as _H
from cinestar.plans import people as _W
from cinestar.plans import pipeline as _L
from cinestar.plans import profiling as _P
from cinestar.plans import publish as _X
from cinestar.plans import quality as _Q
from cinestar.plans import reports as _R
from cinestar.plans import similar as _N
from cinestar.plans.catalogue import Catalogue, open_catalogue
from cinestar.sources.storage import write_parquet as _write


def _cat(spark: SparkSession, source_dir: str):
    return open_catalogue(spark, source_dir)


# ------------------------------------------------------------ gold tables

def _gold(name):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        from cinestar.plans.gold_jobs import publish_gold_table
        return publish_gold_table(_cat(spark, source_dir), name)
    job.__name__ = f"gold_{name}"
    job.__doc__ = f"Build gold table {name} from the raw sources, store, check and report it."
    return job


gold_dim_genre = _gold("dim_genre")
gold_dim_profession = _gold("dim_profession")
gold_dim_crew = _gold("dim_crew")
gold_dim_region = _gold("dim_region")
gold_dim_language = _gold("dim_language")
gold_dim_name = _gold("dim_name")
gold_dim_title = _gold("dim_title")
gold_dim_principals = _gold("dim_principals")
gold_fact_title_ratings = _gold("fact_title_ratings")
gold_fact_episodes = _gold("fact_episodes")
gold_bridge_title_genre = _gold("bridge_title_genre")
gold_bridge_profession = _gold("bridge_profession")
gold_bridge_title_crew = _gold("bridge_title_crew")
gold_bridge_akas = _gold("bridge_akas")


# ------------------------------------------------------------ analytics

def _query(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_cat(spark, source_dir))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


adult_split = _query(A.adult_split)
titles_in_year = _query(A.titles_in_year)
title_genres = _query(A.title_genres)
titles_by_genre = _query(A.titles_by_genre)
title_languages = _query(A.title_languages)
title_regions = _query(A.title_regions)
regional_releases = _query(A.regional_releases)
language_coverage = _query(A.language_coverage)
crew_of_title = _query(A.crew_of_title)
title_categories = _query(A.title_categories)
title_jobs = _query(A.title_jobs)
title_characters = _query(A.title_characters)
crew_diversity = _query(A.crew_diversity)
crew_popularity = _query(A.crew_popularity)
prolific_people = _query(A.prolific_people)
person_professions = _query(A.person_professions)
multi_profession_people = _query(A.multi_profession_people)
episodes_per_season = _query(A.episodes_per_season)
season_distribution = _query(A.season_distribution)
series_size_vs_rating = _query(A.series_size_vs_rating)
top_rated_movies_of_year = _query(A.top_rated_movies_of_year)
top_rated_by_year_genre = _query(A.top_rated_by_year_genre)
rating_trend = _query(A.rating_trend)
approx_rating_quantiles = _query(A.approx_rating_quantiles)
rating_by_genre = _query(A.rating_by_genre)
top_directors_by_genre = _query(A.top_directors_by_genre)
rating_coverage = _query(A.rating_coverage)
rating_summary = _query(A.rating_summary)
runtime_trend = _query(A.runtime_trend)
runtime_distribution = _query(A.runtime_distribution)
top_genres = _query(A.top_genres)
value_frequencies = _query(A.value_frequencies)
bridge_conditional_counts = _query(A.bridge_conditional_counts)
list_outlier_flags = _query(A.list_outlier_flags)
join_coverage = _query(A.join_coverage)


# ------------------------------------------------------------ profiling


def profile_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact column profile of the seven raw sources, saved as a table."""
    return _P.profile_sources(_cat(spark, source_dir))


approx_profile_sources = _query(_P.approx_profile_sources)
profile_source_keys = _query(_P.profile_source_keys)
profile_list_columns = _query(_P.profile_list_columns)
common_list_items = _query(_P.common_list_items)
likely_numeric_columns = _query(_P.likely_numeric_columns)
column_sample_values = _query(_P.column_sample_values)
column_quality_flags = _query(_P.column_quality_flags)
source_overview = _query(_P.source_overview)
sampled_profile = _query(_P.sampled_profile)
discover_joins = _query(_F.discover_joins)
discover_keys = _query(_F.discover_keys)


# ------------------------------------------------------------ quality


gold_integrity_suite = _query(_Q.integrity_suite)
gold_foreign_key_checks = _query(_Q.foreign_key_checks)
gold_write_bands = _query(_Q.write_bands)
sentinel_rates = _query(_Q.sentinel_rates)
domain_checks = _query(_Q.domain_checks)
dimension_member_checks = _query(_Q.dimension_member_checks)
contract_violations = _query(_Q.contract_violations)
gold_orphans = _query(_Q.gold_orphans)
gold_row_count_checks = _query(_Q.row_count_checks)


# ------------------------------------------------------------ reports


layer_reconciliation = _query(_R.layer_reconciliation)
title_mart = _query(_R.title_mart)
rating_history = _query(_R.rating_history)
repeat_collaborations = _query(_R.repeat_collaborations)
dashboard_figures = _query(_D.dashboard_figures)
rating_cube = _query(_D.rating_cube)
season_ratings = _query(_D.season_ratings)
person_mart = _query(_W.person_mart)
collaboration_distance = _query(_W.collaboration_distance)
similar_titles = _query(_N.similar_titles)


# ------------------------------------------------------------ pipeline


def land_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the seven sources as bronze tables and reconcile row counts."""
    return _L.new_pipeline(_cat(spark, source_dir)).land_bronze()


def _silver(source):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _L.silver_job(_cat(spark, source_dir), source)
    job.__name__ = f"silver_{source}"
    job.__doc__ = f"Land {source}, clean it into silver with its rejects logged, check the balance."
    return job


silver_name_basics = _silver("name_basics")
silver_title_basics = _silver("title_basics")
silver_title_crew = _silver("title_crew")
silver_title_episode = _silver("title_episode")
silver_title_principals = _silver("title_principals")
silver_title_ratings = _silver("title_ratings")
silver_title_akas = _silver("title_akas")


def _silver_run(spark: SparkSession, source_dir: str):
    p = _L.new_pipeline(_cat(spark, source_dir))
    p.land_bronze()
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(p.build_silver, _L.SOURCES))
    return p


def silver_reject_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The reject log after one silver run over all seven sources."""
    return _silver_run(spark, source_dir).run_rejects()


def silver_row_conservation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted = bronze - rejected for every silver table; an imbalance stops the run."""
    return _silver_run(spark, source_dir).row_conservation()


def catalogue_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole run from raw sources to the validated gold model; rows per gold table.

    Each source folder has its own warehouse below the shared folder.  A run that stopped there is
    taken up where it stopped; after a finished one everything is loaded anew.
    """
    name = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return _L.new_pipeline(Catalogue(spark, source_dir), lasting_path(spark, "cinestar-warehouse", name)).run()


# ------------------------------------------------------------ code lists


def codes_from_language_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language codes from the language page's first wikitable, landed as ref_language_codes."""
    cat = _cat(spark, source_dir)
    return _write(cat.language_codes(), f"{_scratch(spark, 'codes')}/ref_language_codes")


def codes_from_region_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current and former region codes from the region page, landed as ref_region_codes."""
    cat = _cat(spark, source_dir)
    return _write(cat.region_codes(), f"{_scratch(spark, 'codes')}/ref_region_codes")


def land_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both code lists delivered as CSV files and landed from them as reference tables."""
    return Catalogue(spark, source_dir).land_code_lists(_scratch(spark, "code-lists"))


def code_list_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size, NULL and former-region checks of the two code lists; a failure stops the run."""
    cat = _cat(spark, source_dir)
    return _Q.code_list_checks(cat.language_codes(), cat.region_codes())


# ------------------------------------------------------------ publishing


def export_gold_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the 14 gold tables as Parquet folders with tiered file counts."""
    return _X.export_gold(_cat(spark, source_dir))


export_manifest = _query(_X.export_and_manifest)
load_conformed_gold = _query(_X.export_and_load_conformed)
serving_views = _query(_X.serving_views)
curve_gold_layout = _query(_X.curve_layout)
publish_catalog = _query(_X.publish_catalog)


def gold_bucketed_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the large gold tables bucketed on their join keys so their joins need no shuffle."""
    return _X.bucketed_layout(_cat(spark, source_dir))


def clustered_gold_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the large gold tables ordered by their clustering keys."""
    cat = _cat(spark, source_dir)
    root = _scratch(spark, "clustered")
    _X.ensure_namespaces(spark, root)
    return _X.clustered_layout(cat, f"{root}/tables", namespace="gold")


# ------------------------------------------------------------ history


scd2_title_history = _query(_H.scd2_title_history)
upsert_dim_name = _query(_H.upsert_dim_name)
apply_deliveries = _query(_H.apply_deliveries)
gold_after_deliveries = _query(_G.gold_after_deliveries)
ratings_as_of_title_version = _query(_H.ratings_as_of_title_version)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension over the catalogue's known release years."""
    from cinestar.plans.gold import dim_date as build
    return build(_cat(spark, source_dir).gold("dim_title"))
