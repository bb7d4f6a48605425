"""Build and audit the option catalog: every form, category and office whose processing time can be requested."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    stack,
    struct,
    when,
    zeroifnull,
)

from waitwatch.functions import html
from waitwatch.functions.labels import first_word, form_code
from waitwatch.operators.joins import lookup_join
from waitwatch.operators.keyed import (
    latest_per_key,
    top_per_key,
    union_by_name,
    anti_join,
)
from waitwatch.operators.ordered import with_row_numbers
from waitwatch.plans.capture import get_latest_time_requests
from waitwatch.schemas import CATEGORY_KEY, OPTIONS_SCHEMA, SERIES_KEY
from waitwatch.storage import pin

# Element ids of the three dependent dropdowns, from the top of the hierarchy down.
FORM_DROPDOWN = "selectForm"
CATEGORY_DROPDOWN = "selectFormCategory"
OFFICE_DROPDOWN = "selectOfficeOrCenter"
DROPDOWNS = (FORM_DROPDOWN, CATEGORY_DROPDOWN, OFFICE_DROPDOWN)

PAGE_ORDER = ["crawl_id", "form_position", "category_position", "office_position"]


def extract_dropdown_lists(pages_df: DataFrame) -> DataFrame:
    """Extract the ``options`` texts for each distinct page and dropdown, including the placeholder."""
    markup_df = (
        pages_df.select("seq", "html")
        .distinct()
        .select("seq", html.strip_comments_and_scripts("html").alias("markup"))
    )
    dropdown_structs = [
        struct(
            lit(name).alias("dropdown"),
            html.dropdown(col("markup"), name).alias("content"),
        )
        for name in DROPDOWNS
    ]
    dropdowns_df = markup_df.select("seq", inline(array(*dropdown_structs)))
    return dropdowns_df.select(
        "seq", "dropdown", html.extract_option_texts(col("content")).alias("options")
    )


def extract_dropdown_entries(pages_df: DataFrame) -> DataFrame:
    """Return one row per selectable dropdown entry, numbered from 1 in page order."""
    lists_df = extract_dropdown_lists(pages_df).select(
        "seq", "dropdown", html.drop_placeholder(col("options")).alias("entries")
    )
    return _explode_entries(lists_df, ["seq", "dropdown"], "entry_position", "label")


def _explode_entries(
    lists_df: DataFrame, keep_cols: list[str], position_col: str, label_col: str
) -> DataFrame:
    exploded_df = lists_df.select(
        *keep_cols, posexplode_outer("entries").alias(position_col, label_col)
    )
    return exploded_df.filter(col(position_col).isNotNull()).withColumn(
        position_col, col(position_col) + 1
    )


def extract_crawled_options(pages_df: DataFrame) -> DataFrame:
    """Extract every form, category and office path reachable from a crawl's start page.

    Uses only the latest snapshot of each page, and only the dropdown populated by that page's selection.
    Orphan pages and parents without children produce no rows. Duplicate entries are preserved. The
    ``PAGE_ORDER`` columns record the order in which the options appear on the site.
    """
    has_form = col("form_key").isNotNull()
    has_category = col("category_key").isNotNull()
    markup = html.strip_comments_and_scripts("html")
    active_dropdown = (
        when(has_category, html.dropdown(markup, OFFICE_DROPDOWN))
        .when(has_form, html.dropdown(markup, CATEGORY_DROPDOWN))
        .otherwise(html.dropdown(markup, FORM_DROPDOWN))
    )
    latest_pages_df = latest_per_key(pages_df, ["crawl_id", *CATEGORY_KEY])
    lists_df = pin(
        latest_pages_df.withColumn(
            "entries", html.drop_placeholder(html.extract_option_texts(active_dropdown))
        ).drop("html")
    )

    forms_df = _explode_entries(
        lists_df.filter(~has_form & ~has_category),
        ["crawl_id"],
        "form_position",
        "form_key",
    )
    categories_df = _explode_entries(
        lists_df.filter(has_form & ~has_category),
        ["crawl_id", "form_key"],
        "category_position",
        "category_key",
    )
    offices_df = _explode_entries(
        lists_df.filter(has_category),
        ["crawl_id", *CATEGORY_KEY, "fetched_at"],
        "office_position",
        "office_key",
    )
    paths_df = forms_df.join(categories_df, ["crawl_id", "form_key"]).join(
        offices_df, ["crawl_id", *CATEGORY_KEY]
    )
    return paths_df.select(
        *PAGE_ORDER, *SERIES_KEY, col("fetched_at").alias("gather_date")
    )


def assign_option_ids(crawled_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Convert crawled options to catalog rows with sequential ids in page order. URLs are not known yet and are null."""
    numbered_df = with_row_numbers(crawled_df, PAGE_ORDER, "option_id", first_id)
    return numbered_df.withColumn("api_url", lit(None).cast("string")).select(
        *OPTIONS_SCHEMA.names
    )


def deduplicate_options(crawled_df: DataFrame) -> DataFrame:
    """Deduplicate options by series key, keeping the first occurrence in page order."""
    first_occurrence = F.min(struct(*PAGE_ORDER, "gather_date"))
    return (
        crawled_df.groupBy(*SERIES_KEY)
        .agg(first_occurrence.alias("first"))
        .select(*SERIES_KEY, "first.*")
    )


def find_new_options(options_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Build catalog rows for ``deduplicate_options`` output missing from ``options_df``, with ids after its maximum."""
    (max_id,) = options_df.agg(F.max("option_id")).first()
    new_options_df = anti_join(
        listed_df, options_df.select(*SERIES_KEY).distinct(), SERIES_KEY
    )
    return assign_option_ids(new_options_df, first_id=(max_id or 0) + 1)


def mark_listed(options_df: DataFrame, listed_df: DataFrame) -> DataFrame:
    """Add a ``listed`` flag that is true if the option's series key is in the ``deduplicate_options`` output."""
    flags_df = listed_df.select(*SERIES_KEY, lit(True).alias("listed"))
    return (
        lookup_join(options_df, flags_df, SERIES_KEY, "left")
        .fillna(False, "listed")
        .select(*options_df.columns, "listed")
    )


def diff_rebuilt_catalog(options_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Compare each series key's minimum id before and after a rebuild, and classify the change."""
    ids_df = union_by_name(
        options_df.select(*SERIES_KEY, col("option_id").alias("old_id")),
        rebuilt_df.select(*SERIES_KEY, col("option_id").alias("new_id")),
    )
    old_id, new_id = F.min("old_id"), F.min("new_id")
    change_type = (
        when(old_id.isNull(), "added")
        .when(new_id.isNull(), "removed")
        .when(old_id == new_id, "unchanged")
        .otherwise("renumbered")
    )
    return ids_df.groupBy(*SERIES_KEY).agg(
        old_id.alias("old_id"), new_id.alias("new_id"), change_type.alias("change")
    )


def select_collector_options(options_df: DataFrame) -> DataFrame:
    """Select the option columns that a collector needs."""
    return options_df.select("option_id", *SERIES_KEY, "api_url")


def join_latest_captured_urls(
    options_df: DataFrame, captured_df: DataFrame
) -> DataFrame:
    """Join options to the URL and timestamp of their latest captured request, dropping options without one."""
    urls_df = get_latest_time_requests(
        captured_df.select("seq", "option_id", "requested_at", "url")
    )
    return options_df.join(urls_df, "option_id").select(
        "option_id",
        *SERIES_KEY,
        col("requested_at").alias("gather_date"),
        col("url").alias("api_url"),
    )


def count_hierarchy_levels(options_df: DataFrame) -> DataFrame:
    """Count total options and distinct forms, categories and offices per category, per form and overall."""
    series_counts_df = options_df.groupBy(*SERIES_KEY).count()

    def count_level(level: str, group_cols: list[str]) -> DataFrame:
        return series_counts_df.groupBy(*group_cols).agg(
            lit(level).alias("level"),
            count_distinct("form_key").alias("forms"),
            count_distinct(*CATEGORY_KEY).alias("categories"),
            count_distinct("office_key").alias("offices"),
            zeroifnull(F.sum("count")).alias("option_count"),
        )

    levels_df = union_by_name(
        count_level("category", CATEGORY_KEY),
        count_level("form", ["form_key"]),
        count_level("all", []),
    )
    return levels_df.select(
        "level", *CATEGORY_KEY, "forms", "categories", "offices", "option_count"
    )


def build_office_lookup(options_df: DataFrame) -> DataFrame:
    """Build an office lookup keyed by category and the label's first word. Collisions use the highest option id."""
    labels_df = options_df.groupBy(*SERIES_KEY).agg(
        F.max("option_id").alias("option_id")
    )
    return labels_df.groupBy(
        *CATEGORY_KEY, first_word("office_key").alias("prefix")
    ).agg(
        max_by("office_key", "option_id").alias("office_key"),
        count("*").alias("label_count"),
    )


def resolve_form_codes(requests_df: DataFrame, options_df: DataFrame) -> DataFrame:
    """Resolve each request's form code to its full label. If labels share a code, use the highest option id."""
    labels_df = options_df.groupBy(form_code("form_key").alias("code")).agg(
        max_by("form_key", "option_id").alias("form_key")
    )
    codes_df = requests_df.filter(col("form_names").isNotNull()).select(
        "request_id", form_code("form_names").alias("code")
    )
    return lookup_join(codes_df.distinct(), labels_df, ["code"], "left").select(
        "request_id", "code", "form_key"
    )


def _find_shared_urls(options_df: DataFrame) -> DataFrame:
    """Find options that share a URL with a different series key, along with the minimum conflicting id.

    That id belongs to the URL's first series key, or to its second for options that have the first, so
    two series keys per URL are enough no matter how many options share it.
    """
    with_url_df = options_df.filter(col("api_url").isNotNull()).select(
        "option_id", "api_url", struct(*SERIES_KEY).alias("labels")
    )
    min_ids_df = with_url_df.groupBy("api_url", "labels").agg(
        F.min("option_id").alias("holder")
    )
    conflicts_df = (
        top_per_key(min_ids_df, ["api_url"], ["holder"], 2, "place")
        .groupBy("api_url")
        .agg(
            F.min("holder").alias("first_holder"),
            min_by("labels", "holder").alias("first_labels"),
            F.max("holder").alias("second_holder"),
        )
        .filter(col("first_holder") < col("second_holder"))
    )
    other_id = when(
        col("labels") == col("first_labels"), col("second_holder")
    ).otherwise(col("first_holder"))
    return lookup_join(with_url_df, conflicts_df, ["api_url"]).select(
        "option_id", other_id.alias("other_id")
    )


def audit(options_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Return one row per option and problem: ``no_url``, ``shared_url``, ``repeated_labels`` or ``never_timed``."""
    combined_df = union_by_name(
        options_df.select(*SERIES_KEY, "option_id"),
        observations_df.filter(col("time_val").isNotNull()).select(
            *SERIES_KEY, lit(True).alias("timed")
        ),
    )
    series_stats_df = combined_df.groupBy(*SERIES_KEY).agg(
        F.min("option_id").alias("first_id"), F.max("timed").alias("timed")
    )
    checks = stack(
        lit(3),
        *(col("api_url").isNull(), lit("no_url"), lit(None)),
        *(col("first_id") < col("option_id"), lit("repeated_labels"), col("first_id")),
        *(col("timed").isNull(), lit("never_timed"), lit(None)),
    ).alias("found", "problem", "other_id")
    check_results_df = lookup_join(options_df, series_stats_df, SERIES_KEY).select(
        "option_id", checks
    )
    shared_urls_df = _find_shared_urls(options_df).withColumn(
        "problem", lit("shared_url")
    )
    return check_results_df.filter("found").drop("found").unionByName(shared_urls_df)
