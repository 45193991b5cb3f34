"""Jobs agree with their reference SQL (DuckDB, no HTML parser) on the test tables."""

import pytest

from estatelens.plans import analytics as PA
from estatelens.plans import batches as PB
from estatelens.plans import complexes as PC
from estatelens.plans import crawl as PW
from estatelens.plans import exports as PE
from estatelens.plans import flats as PF
from estatelens.plans import loads as PO
from estatelens.plans import market as PM
from estatelens.plans import snapshots as PN
from estatelens.plans import streams as PS
from estatelens.plans import listings as PL
from tests.compare import duck, duck_rows, spark_rows

CASES = [
    ("latest_fetch_per_url", PL.latest_fetch_per_url, PL.LATEST_FETCH_PER_URL_SQL),
    ("page_regions", PL.page_regions, PL.PAGE_REGIONS_SQL),
    ("fetch_failures_by_region", PL.fetch_failures_by_region, PL.FETCH_FAILURES_BY_REGION_SQL),
    ("extract_flat_links", PL.extract_flat_links, PL.EXTRACT_FLAT_LINKS_SQL),
    ("flats_page_count", PL.flats_page_count, PL.FLATS_PAGE_COUNT_SQL),
    ("complexes_page_count", PL.complexes_page_count, PL.COMPLEXES_PAGE_COUNT_SQL),
    ("plan_flats_pages", PL.plan_flats_pages, PL.PLAN_FLATS_PAGES_SQL),
    ("plan_complexes_pages", PL.plan_complexes_pages, PL.PLAN_COMPLEXES_PAGES_SQL),
    ("dedupe_flat_links", PL.dedupe_flat_links, PL.DEDUPE_FLAT_LINKS_SQL),
    ("extract_complex_cards", PL.extract_complex_cards, PL.EXTRACT_COMPLEX_CARDS_SQL),
    ("flag_complex_badges", PL.flag_complex_badges, PL.FLAG_COMPLEX_BADGES_SQL),
    ("normalize_whitespace", PL.normalize_whitespace, PL.NORMALIZE_WHITESPACE_SQL),
    ("attach_detail_pages", PL.attach_detail_pages, PL.ATTACH_DETAIL_PAGES_SQL),
    ("missing_detail_pages", PL.missing_detail_pages, PL.MISSING_DETAIL_PAGES_SQL),
    ("record_errors", PL.record_errors, PL.RECORD_ERRORS_SQL),
    ("crawl_coverage", PL.crawl_coverage, PL.CRAWL_COVERAGE_SQL),
    ("discover_complex_listing_pages", PL.discover_complex_listing_pages, PL.DISCOVER_COMPLEX_LISTING_PAGES_SQL),
    ("flats_joined_to_complexes", PF.flats_joined_to_complexes, PF.FLATS_JOINED_TO_COMPLEXES_SQL),
    ("sales_status", PC.sales_status, PC.SALES_STATUS_SQL),
    ("floors_count", PC.floors_count, PC.FLOORS_COUNT_SQL),
    ("ceiling_height", PC.ceiling_height, PC.CEILING_HEIGHT_SQL),
    ("project_type", PC.project_type, PC.PROJECT_TYPE_SQL),
    ("parking_text", PC.parking_text, PC.PARKING_TEXT_SQL),
    ("complex_description", PC.complex_description, PC.COMPLEX_DESCRIPTION_SQL),
    ("apartments_count", PC.apartments_count, PC.APARTMENTS_COUNT_SQL),
    ("metro_name", PC.metro_name, PC.METRO_NAME_SQL),
    ("builder_info", PC.builder_info, PC.BUILDER_INFO_SQL),
    ("address_info", PC.address_info, PC.ADDRESS_INFO_SQL),
    ("aggregate_rating", PC.aggregate_rating, PC.AGGREGATE_RATING_SQL),
    ("complex_deadline", PC.complex_deadline, PC.COMPLEX_DEADLINE_SQL),
    ("criterion_ratings", PC.criterion_ratings, PC.CRITERION_RATINGS_SQL),
    ("complex_rating_leaderboard", PC.complex_rating_leaderboard, PC.COMPLEX_RATING_LEADERBOARD_SQL),
    ("blacklisted_complexes", PC.blacklisted_complexes, PC.BLACKLISTED_COMPLEXES_SQL),
    ("builder_summary", PC.builder_summary, PC.BUILDER_SUMMARY_SQL),
    ("flat_description", PF.flat_description, PF.FLAT_DESCRIPTION_SQL),
    ("flat_house_fields", PF.flat_house_fields, PF.FLAT_HOUSE_FIELDS_SQL),
    ("flats_price_per_m2_by_region", PF.flats_price_per_m2_by_region, PF.FLATS_PRICE_PER_M2_BY_REGION_SQL),
    ("deadline_postponements", PF.deadline_postponements, PF.DEADLINE_POSTPONEMENTS_SQL),
    ("metro_station_summary", PF.metro_station_summary, PF.METRO_STATION_SUMMARY_SQL),
    ("price_changes_between_fetches", PF.price_changes_between_fetches, PF.PRICE_CHANGES_BETWEEN_FETCHES_SQL),
    ("stream_fetch_status_by_hour", PS.stream_fetch_status_by_hour, PS.STREAM_FETCH_STATUS_BY_HOUR_SQL),
    ("stream_latest_flat_prices", PS.stream_latest_flat_prices, PS.STREAM_LATEST_FLAT_PRICES_SQL),
    ("stream_site_total_monitor", PS.stream_site_total_monitor, PS.STREAM_SITE_TOTAL_MONITOR_SQL),
    ("quarantine_bad_batches", PB.quarantine_bad_batches, PB.QUARANTINE_BAD_BATCHES_SQL),
    ("clean_list_text", PB.clean_list_text, PB.CLEAN_LIST_TEXT_SQL),
    ("split_metro", PB.split_metro, PB.SPLIT_METRO_SQL),
    ("split_price", PB.split_price, PB.SPLIT_PRICE_SQL),
    ("split_deadline", PB.split_deadline, PB.SPLIT_DEADLINE_SQL),
    ("sanitize_column_names", PB.sanitize_column_names, PB.SANITIZE_COLUMN_NAMES_SQL),
    ("load_flat_batches", PB.load_flat_batches, PB.LOAD_FLAT_BATCHES_SQL),
    ("load_complex_batches", PB.load_complex_batches, PB.LOAD_COMPLEX_BATCHES_SQL),
    ("refresh_flats_from_batches", PS.refresh_flats_from_batches, PB.REFRESH_FLATS_FROM_BATCHES_SQL),
    ("upsert_complexes_by_link", PB.upsert_complexes_by_link, PB.UPSERT_COMPLEXES_BY_LINK_SQL),
    ("flat_snapshot_diff", PE.flat_snapshot_diff, PF.FLAT_SNAPSHOT_DIFF_SQL),
    ("load_summary", PE.load_summary, PE.LOAD_SUMMARY_SQL),
    ("write_flat_batches", PE.write_flat_batches, PE.WRITE_FLAT_BATCHES_SQL),
    ("write_complex_batches", PE.write_complex_batches, PE.WRITE_COMPLEX_BATCHES_SQL),
    ("pair_labels_values", PF.pair_labels_values, PF.PAIR_LABELS_VALUES_SQL),
    ("field_label_frequencies", PF.field_label_frequencies, PF.FIELD_LABEL_FREQUENCIES_SQL),
    ("transliterate_labels", PF.transliterate_labels, PF.TRANSLITERATE_LABELS_SQL),
    ("complex_parameters", PC.complex_parameters, PC.COMPLEX_PARAMETERS_SQL),
    ("expert_ratings", PC.expert_ratings, PC.EXPERT_RATINGS_SQL),
    ("flat_main_fields", PF.flat_main_fields, PF.FLAT_MAIN_FIELDS_SQL),
    ("merge_flat_fields", PF.merge_flat_fields, PF.MERGE_FLAT_FIELDS_SQL),
    ("near_duplicate_flat_descriptions", PA.near_duplicate_flat_descriptions, PA.NEAR_DUPLICATE_FLAT_DESCRIPTIONS_SQL),
    ("resume_flats_load", PB.resume_flats_load, PB.RESUME_FLATS_LOAD_SQL),
    ("resume_complexes_load", PB.resume_complexes_load, PB.RESUME_COMPLEXES_LOAD_SQL),
    ("nearest_complexes", PM.nearest_complexes, PM.NEAREST_COMPLEXES_SQL),
    ("flat_price_against_peers", PM.flat_price_against_peers, PM.FLAT_PRICE_AGAINST_PEERS_SQL),
    ("better_flats_nearby", PM.better_flats_nearby, PM.BETTER_FLATS_NEARBY_SQL),
    ("flat_market_by_day", PM.flat_market_by_day, PM.FLAT_MARKET_BY_DAY_SQL),
    ("flat_price_index", PM.flat_price_index, PM.FLAT_PRICE_INDEX_SQL),
    ("delivery_calendar", PM.delivery_calendar, PM.DELIVERY_CALENDAR_SQL),
    ("plan_next_crawl", PW.plan_next_crawl, PW.PLAN_NEXT_CRAWL_SQL),
    ("finish_flats_load", PO.finish_flats_load, PO.FINISH_FLATS_LOAD_SQL),
    ("finish_complexes_load", PO.finish_complexes_load, PO.FINISH_COMPLEXES_LOAD_SQL),
    ("publish_catalog_tables", PE.publish_catalog_tables, PE.PUBLISH_CATALOG_TABLES_SQL),
    ("complex_snapshot_diff", PN.complex_snapshot_diff, PN.COMPLEX_SNAPSHOT_DIFF_SQL),
    ("complex_status_history", PN.complex_status_history, PN.COMPLEX_STATUS_HISTORY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    import os

    base = os.path.join(data_root, scale)
    df = job(spark, base)
    cols = df.columns
    assert spark_rows(df, cols) == duck_rows(duck(base), sql, cols)
