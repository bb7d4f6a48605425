"""Cluster free-text reject messages into causes.

Messages are first normalized to *wordings* by removing case, accents, numbers and punctuation. Wordings that are
similar, by the cosine similarity of their character-trigram TF-IDF vectors, form a cause, which is named after its
most frequent wording. No causes are hard-coded.

Text similarity cannot match messages across languages, but the history can: while a series is rejected for one cause,
its message alternates between that cause's wordings. Two groups are therefore merged if each mostly alternates with
the other. The caller may also supply *cues*, keyword prefixes that name causes and merge groups.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    lag,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    md5,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    sqrt,
    startswith,
    struct,
    substring,
    translate,
    trim,
    when,
    zeroifnull,
)

from waitwatch.operators.graph import connected_components
from waitwatch.operators.joins import fan_out_join, lookup_join
from waitwatch.operators.keyed import top_per_key, union_by_name
from waitwatch.plans.points import aggregate_by_series_day
from waitwatch.plans.quality import rejects
from waitwatch.schemas import SERIES_KEY
from waitwatch.storage import stage

NO_TEXT = "no text"
MIN_COSINE = 0.5
# Cosine upper bounds use a slightly lower threshold so that rounding error cannot prune a valid pair.
_MIN_COSINE_BOUND = MIN_COSINE - 1e-6
# The first pass compares each wording with the most frequent few in each block. This affects cost, not results.
LEADERS_PER_BLOCK = 3
# Two groups alternate if the message switches between them reach this count and this share of each group's switches.
MIN_SWITCHES = 10
MIN_SWITCH_RATIO = 2 / 3
# Cues are joined to words on a prefix of this length, so a shorter cue matches only a whole word.
_CUE_KEY_LENGTH = 3

_COMBINING_MARK_PATTERN = r"\p{InCombiningDiacriticalMarks}"
_ACCENTED_LETTERS = [
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if len(unicodedata.normalize("NFD", letter)) > 1
]


def wording(message: Column | str) -> Column:
    """Normalize a message to lowercase, unaccented words separated by single spaces."""
    base_letters = "".join(
        unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED_LETTERS
    )
    normalized = regexp_replace(
        translate(lower(message), "".join(_ACCENTED_LETTERS), base_letters),
        _COMBINING_MARK_PATTERN,
        "",
    )
    return trim(regexp_replace(normalized, r"[^\p{L}\p{M}]+", " "))


def _vectors(wordings: DataFrame) -> DataFrame:
    """Build each wording's trigram-to-TF-IDF map, with its L2 norm (``length``) and its ``shared`` trigrams.

    With trigrams ordered from rare to common, a trigram's ``reach`` is the norm of the unit vector's suffix starting
    at that trigram. The cosine similarity of two wordings is at most the product of their suffix norms at the first
    shared trigram. Assigning a wording to the ``block`` of every trigram whose suffix norm meets the threshold
    (prefix filtering) therefore guarantees that similar wordings share a block.
    """
    trigrams = regexp_extract_all(format_string(" %s ", "wording"), lit("(?=(...))"), 1)
    term_freqs = (
        wordings.withColumn("trigram", explode(trigrams))
        .groupBy("id", "weight", "trigram")
        .count()
    )
    doc_freqs = term_freqs.groupBy("trigram").agg(count("*").alias("wordings"))
    tf_idf = (1 + log("count")) * (
        1 + log((1 + wordings.count()) / (1 + col("wordings")))
    )
    scored = lookup_join(term_freqs, doc_freqs, ["trigram"]).withColumn("score", tf_idf)
    doc_freq_window = Window.partitionBy("id").orderBy(desc("wordings"), "trigram")
    scored = scored.withColumn(
        "rest", sqrt(F.sum(col("score") ** 2).over(doc_freq_window))
    )
    norm = F.max("rest").over(Window.partitionBy("id"))
    scored = scored.withColumns(
        {"reach": col("rest") / norm, "part": col("score") / norm}
    )
    scored = scored.withColumn("left", row_number().over(doc_freq_window))
    block_entry = struct(col("trigram").alias("block"), "reach", "part", "left")
    return scored.groupBy("id", "weight").agg(
        map_from_entries(collect_list(struct("trigram", "score"))).alias("scores"),
        F.max("rest").alias("length"),
        collect_list(when(col("wordings") > 1, block_entry)).alias("shared"),
    )


def _members(vectors: DataFrame) -> DataFrame:
    """Return one row per wording and block, with the trigram's normalized weight (``part``) and suffix size (``left``)."""
    return vectors.select("id", "weight", inline("shared")).filter(
        col("reach") >= _MIN_COSINE_BOUND
    )


def _passes_cosine_bound() -> Column:
    return col("reach") * col("other_reach") >= _MIN_COSINE_BOUND


def _filter_similar_pairs(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the distinct ``pairs`` whose wordings ``id`` and ``similar`` meet the cosine similarity threshold."""
    other_vectors = vectors.selectExpr(
        "id AS similar", "scores AS other_scores", "length AS other_length"
    )
    pair_vectors = lookup_join(
        lookup_join(pairs.distinct(), vectors, ["id"]), other_vectors, ["similar"]
    )
    products = map_values(
        map_zip_with("scores", "other_scores", lambda _, x, y: zeroifnull(x * y))
    )
    cosine = aggregate(products, lit(0.0), lambda acc, x: acc + x) / expr(
        "length * other_length"
    )
    return pair_vectors.filter(F.round(cosine, 9) >= MIN_COSINE).select(*pairs.columns)


def _generate_leader_pairs(members: DataFrame) -> DataFrame:
    """Generate candidate pairs of each wording (``id``) and the top-ranked wordings in its blocks (``similar``)."""
    ranked = top_per_key(
        members,
        ["block"],
        [desc("weight"), desc("reach"), "id"],
        LEADERS_PER_BLOCK,
        "rank",
    )
    leaders = ranked.selectExpr("block", "id AS similar", "reach AS other_reach")
    pairs = lookup_join(members, leaders, ["block"]).filter(_passes_cosine_bound())
    return pairs.filter("id != similar").select("id", "similar")


def _filter_mixed_blocks(members: DataFrame) -> DataFrame:
    """Keep the members of multi-group blocks, adding the ``largest`` group and the member count ``outside`` it."""
    group_sizes = members.groupBy("block", "group").count()
    block_stats = group_sizes.groupBy("block").agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    return stage(lookup_join(members, block_stats.filter("outside > 0"), ["block"]))


def _reblock_by_second_trigram(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Assign members to sub-blocks keyed by their block's trigram plus a later one, or by the first trigram alone.

    Two wordings have no overlap between their first and second shared trigrams. The cosine bound therefore still holds
    when ``reach`` covers only the first trigram's weight and the suffix starting at the second, if there is one.
    """
    later_trigrams_sql = "transform(filter(shared, it -> it.left < left), it -> struct(it.block AS second, it.reach AS rest))"
    second_trigrams = expr(
        f"inline(array_append({later_trigrams_sql}, struct('' AS second, 0D AS rest)))"
    )
    exploded = lookup_join(members, vectors.select("id", "shared"), ["id"]).select(
        "id", "group", "block", "part", second_trigrams
    )
    reblocked = exploded.selectExpr(
        "id", "group", "concat(block, second) AS block", "hypot(part, rest) AS reach"
    )
    return reblocked.filter(col("reach") >= _MIN_COSINE_BOUND)


def _split_mixed_blocks(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """Split mixed blocks with ``_reblock_by_second_trigram`` where that reduces the number of candidate pairs.

    No similar pair is lost. Splitting helps when many dissimilar wordings happen to share a trigram, but not when they
    share a whole word. A split is attempted only if it produces fewer rows than the block has pairs.
    """
    block_costs = members.groupBy("block").agg(
        F.sum("outside").alias("pairs"), F.sum("left").alias("rows")
    )
    oversized_blocks = stage(block_costs.filter("pairs > rows"))
    if oversized_blocks.isEmpty():
        return members
    reblocked = _filter_mixed_blocks(
        _reblock_by_second_trigram(
            lookup_join(members, oversized_blocks, ["block"]), vectors
        )
    )
    reblocked = reblocked.withColumn("whole", substring("block", 1, 3))
    split_costs = reblocked.groupBy(col("whole").alias("block")).agg(
        F.sum("outside").alias("pairs_after")
    )
    blocks_to_split = stage(
        oversized_blocks.join(split_costs, "block", "left")
        .filter("zeroifnull(pairs_after) < pairs")
        .select("block")
    )
    unsplit_members = lookup_join(members, blocks_to_split, ["block"], "left_anti")
    return union_by_name(
        unsplit_members,
        lookup_join(reblocked, blocks_to_split.toDF("whole"), ["whole"]),
    )


def _generate_cross_group_pairs(members: DataFrame) -> DataFrame:
    """Generate candidate pairs within each mixed block whose ``group`` and ``other_group`` differ.

    Every such pair has a member outside the block's largest group, so that group is never self-joined.
    """
    minority_members = members.filter(col("group") != col("largest"))
    candidates = minority_members.selectExpr(
        "block", "id AS similar", "group AS other_group", "reach AS other_reach"
    )
    is_cross_group = (col("group") == col("largest")) | (
        col("group") < col("other_group")
    )
    pairs = fan_out_join(
        members,
        candidates,
        ["block"],
        "id",
        condition=is_cross_group & _passes_cosine_bound(),
    )
    return pairs.select("id", "similar", "group", "other_group")


def _merged(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``edges`` and return each ``id`` with its resulting ``group``."""
    roots = connected_components(edges, *edges.columns).toDF("group", "root")
    return stage(
        lookup_join(groups, roots, ["group"], "left").select(
            "id", coalesce("root", "group").alias("group")
        )
    )


def _cluster_messages(wordings: DataFrame) -> DataFrame:
    """Assign each wording ``id`` a ``group``: the smallest id in its connected component of the similarity graph."""
    vectors = stage(_vectors(wordings))
    members = _members(vectors)
    groups = _merged(
        wordings.selectExpr("id", "id AS group"),
        _filter_similar_pairs(_generate_leader_pairs(members), vectors),
    )
    mixed_members = _split_mixed_blocks(
        _filter_mixed_blocks(lookup_join(members, groups, ["id"])), vectors
    )
    cross_group_pairs = _filter_similar_pairs(
        _generate_cross_group_pairs(mixed_members), vectors
    )
    return _merged(groups, cross_group_pairs.select("group", "other_group"))


def _count_switches(observations: DataFrame) -> DataFrame:
    """Count how often the wordings ``id`` and ``other`` are adjacent, in either order, in a series' run of rejects."""
    wording_id = md5(nullif(wording(max_by("form_result_msg", "id")), lit("")))
    daily = aggregate_by_series_day(observations, wording_id.alias("id"))
    pairs = daily.withColumn(
        "other", lag("id").over(Window.partitionBy(*SERIES_KEY).orderBy("rundate"))
    )
    symmetric_pairs = expr(
        "inline(array(struct(id, other), struct(other AS id, id AS other)))"
    )
    return (
        pairs.filter("id != other")
        .select(symmetric_pairs)
        .groupBy("id", "other")
        .count()
    )


def _merge_alternating_groups(groups: DataFrame, switches: DataFrame) -> DataFrame:
    """Merge pairs of ``groups`` that mostly alternate with each other."""
    labeled_switches = lookup_join(
        lookup_join(switches, groups, ["id"]),
        groups.toDF("other", "other_group"),
        ["other"],
    )
    switch_counts = (
        labeled_switches.filter("group != other_group")
        .groupBy("group", "other_group")
        .agg(F.sum("count").alias("count"))
    )
    top_partners = switch_counts.groupBy("group").agg(
        max_by("other_group", "count").alias("partner"),
        F.max("count").alias("most"),
        F.sum("count").alias("total"),
    )
    dominant_partners = top_partners.filter(
        col("most") >= greatest(lit(MIN_SWITCHES), MIN_SWITCH_RATIO * col("total"))
    )
    group_pairs = dominant_partners.groupBy(
        greatest("group", "partner").alias("group"),
        least("group", "partner").alias("into"),
    )
    joined = lookup_join(
        groups, group_pairs.count().filter("count = 2"), ["group"], "left"
    )
    return stage(joined.select("id", coalesce("into", "group").alias("group")))


def _match_cues(wordings: DataFrame, cues: DataFrame) -> DataFrame:
    """Return the cause of the earliest matching cue per ``id``, since messages state their main reason first."""
    words = wordings.select(
        "id", posexplode(split("wording", " ")).alias("position", "word")
    )
    normalized_cues = cues.select(wording("cue").alias("cue"), "cause")
    cues_by_prefix = normalized_cues.groupBy(
        substring("cue", 1, _CUE_KEY_LENGTH).alias("start")
    )
    cue_lookup = cues_by_prefix.agg(collect_set(struct("cue", "cause")).alias("cues"))
    candidates = lookup_join(
        words.withColumn("start", substring("word", 1, _CUE_KEY_LENGTH)),
        cue_lookup,
        ["start"],
    )
    matches = candidates.select("id", "position", "word", inline("cues")).filter(
        startswith("word", "cue")
    )
    return matches.groupBy("id").agg(
        F.min(struct("position", "cause"))["cause"].alias("cued")
    )


def _assign_causes(
    wordings: DataFrame, switches: DataFrame, cues: DataFrame | None
) -> DataFrame:
    """Assign each wording the ``cause`` of its own cue, falling back to that of its group's representative wording."""
    grouped = wordings.join(
        _merge_alternating_groups(_cluster_messages(wordings), switches), "id"
    )
    if cues is None:
        grouped = grouped.withColumn("cued", lit(None).cast("string"))
    else:
        grouped = grouped.join(_match_cues(wordings, cues), "id", "left")
    representative = F.min(
        struct(col("cued").isNull(), -col("weight"), "wording", "cued")
    )
    group_cause = coalesce(
        representative["cued"], nullif(representative["wording"], lit("")), lit(NO_TEXT)
    )
    with_group_cause = lookup_join(
        grouped, grouped.groupBy("group").agg(group_cause.alias("inherited")), ["group"]
    )
    return with_group_cause.select(
        "wording", "weight", coalesce("cued", "inherited").alias("cause")
    )


def classify_reject_messages(
    observations: DataFrame, cues: DataFrame | None = None
) -> DataFrame:
    """Return each distinct reject message with its ``cause``, its count and date range, and the cause's total count.

    ``cues`` maps a ``cue``, a word prefix in any language, to the ``cause`` it indicates.
    """
    message_aggs = (
        count("*").alias("rejects"),
        F.min("rundate").alias("first_date"),
        F.max("rundate").alias("last_date"),
    )
    message_stats = rejects(observations).groupBy("form_result_msg").agg(*message_aggs)
    messages = stage(message_stats.withColumn("wording", wording("form_result_msg")))
    wordings = (
        messages.groupBy("wording")
        .agg(F.sum("rejects").alias("weight"))
        .withColumn("id", md5("wording"))
    )
    causes = stage(_assign_causes(stage(wordings), _count_switches(observations), cues))
    causes_with_counts = lookup_join(
        causes,
        causes.groupBy("cause").agg(F.sum("weight").alias("cause_rejects")),
        ["cause"],
    )
    return lookup_join(messages, causes_with_counts, ["wording"]).select(
        "form_result_msg",
        "cause",
        "rejects",
        "cause_rejects",
        "first_date",
        "last_date",
    )
