"""Block low-quality URLs using path templates learned from labelled pages.

Each host's paths form a prefix tree with no depth limit. Numbers and identifiers in a segment are
first replaced with wildcards. Sibling branches and their subtrees are then merged into one ``*``,
except those whose labels differ significantly from their siblings'. Each leaf is a template, such
as ``/forum/*/{n}.html``, and its purity is its smoothed fraction of good pages. A few labels thus
generalize to every URL that matches the template, whether or not it has been fetched.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from formtide.llm.url_rules import (
    UrlRule,
    extract_host,
    match_longest_rule,
    extract_path,
)
from formtide.operators.skew import SkewProfile
from formtide.workspace import leaves_one_stage, materialize, release_stages

_HEX_ID_PATTERN = r"(?<![0-9A-Za-z-])(?=[a-fA-F-]*+[0-9])[0-9a-fA-F-]{16,}+(?![A-Za-z])"
_LEAF_KEY = ["host", "template"]
_BRANCH_KEY = ["node", "segment"]


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring template trees.

    A branch keeps its literal segment if it has at least ``min_labels`` labels and its chi-squared
    statistic against its siblings is at least ``min_chi_squared`` (10.83 is p = 0.001). Template
    purity is smoothed towards host purity, and host purity towards ``prior_purity``, each with a
    pseudocount of ``smoothing``. Templates below ``min_purity`` are blocked.
    """

    min_labels: int = 5
    min_chi_squared: float = 10.83
    smoothing: float = 5.0
    prior_purity: float = 0.8
    min_purity: float = 0.5


@leaves_one_stage
def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    label_col: str = "is_good",
) -> DataFrame:
    """Return each page's ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    The verdict, ``allow`` or ``block``, comes from the longest matching rule and falls back to the
    template's purity. A purity equal to ``min_purity`` is allowed.

    A null label means unlabelled, and a host without labels gets the prior purity. A null URL has
    an empty host and path, and long paths are not truncated. Null ids and duplicate rows are kept,
    and each row's label is counted. Other input columns are ignored. Skewed hosts and paths are
    handled with map-side aggregation and salted joins.
    """
    url = col(url_col).cast("string")
    parsed_pages = materialize(
        pages.select(
            col(id_col).alias("id"),
            monotonically_increasing_id().alias("serial"),
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            with_wildcards(extract_path(url)).alias("shape"),
            col(label_col).cast("boolean").alias("is_good"),
        )
    )
    shapes = parsed_pages.groupBy("host", "shape").agg(
        count("is_good").alias("labels"), count_if("is_good").alias("good")
    )
    templates = _with_purity(_build_template_trees(shapes, settings), settings)
    scored_pages = _join_lookup(
        parsed_pages, templates, ["host", "shape"], spread_by="serial"
    )
    template_verdict = when(col("purity") < settings.min_purity, "block").otherwise(
        "allow"
    )
    return scored_pages.withColumn(
        "fit", match_longest_rule(col("host"), col("path"), rules)
    ).select(
        col("id").alias(id_col),
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def with_wildcards(path: Column) -> Column:
    """Replace hashes and UUIDs with ``{id}``, and other digit sequences with ``{n}``."""
    return regexp_replace(
        regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _build_template_trees(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Add the leaf ``template`` for each distinct normalized path (``shape``)."""
    shapes = materialize(shapes.withColumn("number", monotonically_increasing_id()))
    roots = shapes.select(
        "number", xxhash64("host").alias("root"), "shape", "labels", "good"
    )
    segments = roots.select(
        "*", posexplode(split("shape", "/")).alias("level", "segment")
    )
    segments = _flag_named_branches(
        segments.drop("shape").where(col("level") > 0), settings
    )
    template_part = concat(
        lit("/"), when(col("is_named"), col("segment")).otherwise("*")
    )
    sorted_parts = sort_array(
        collect_list(struct("level", template_part.alias("step")))
    )
    templates = segments.groupBy("number").agg(
        array_join(sorted_parts["step"], "").alias("template")
    )
    return materialize(
        shapes.join(templates, "number", "left").fillna({"template": ""})
    )


def _flag_named_branches(steps: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Set ``is_named`` on path segments that stay literal instead of merging with their siblings.

    Which segments are siblings depends on which ancestors stay literal. Each iteration evaluates
    all levels at once using the previous iteration's flags, until convergence. The result equals
    a top-down build, but the iteration count depends on chains of dependent splits, not on depth.
    """
    ancestor_window = (
        Window.partitionBy("number")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_hash = bit_xor(when(col("is_named"), xxhash64("level", "segment"))).over(
        ancestor_window
    )
    steps = materialize(
        steps.withColumns({"is_named": lit(False), "node": xxhash64("root", "level")})
    )
    while True:
        branches = materialize(
            _sum_label_counts(steps.where(col("labels") > 0), _BRANCH_KEY)
        )
        significant = _distinctive_branches(branches, settings).withColumn(
            "is_named", lit(True)
        )
        previous = steps.drop("was_named").withColumnRenamed("is_named", "was_named")
        flagged = _join_lookup(previous, significant, _BRANCH_KEY, "number").fillna(
            {"is_named": False}
        )
        updated = materialize(
            flagged.withColumn("node", xxhash64("root", "level", prefix_hash))
        )
        release_stages(steps, branches)
        steps = updated
        if steps.where(col("is_named") != col("was_named")).isEmpty():
            return steps


def _distinctive_branches(branches: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return branches whose fraction of good pages differs significantly from their siblings'."""
    candidates = branches.where(col("labels") >= settings.min_labels)
    with_totals = _join_lookup(
        candidates, _sum_label_counts(branches, ["node"], "all_"), ["node"], "segment"
    )
    n_labels, n_good, total_labels, total_good = (
        col(name).cast("double")
        for name in ("labels", "good", "all_labels", "all_good")
    )
    chi_squared = try_divide(
        total_labels * F.pow(n_good * total_labels - total_good * n_labels, 2),
        n_labels * (total_labels - n_labels) * total_good * (total_labels - total_good),
    )
    return with_totals.where(chi_squared >= settings.min_chi_squared).select(
        _BRANCH_KEY
    )


def _with_purity(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    def smooth_purity(prior: Column) -> Column:
        smoothed_good = col("good") + prior * settings.smoothing
        return coalesce(
            try_divide(smoothed_good, col("labels") + settings.smoothing), prior
        )

    leaves = materialize(_sum_label_counts(shapes, _LEAF_KEY))
    host_purity = smooth_purity(lit(settings.prior_purity)).alias("host_purity")
    hosts = _sum_label_counts(leaves, ["host"]).select("host", host_purity)
    purities = _join_lookup(leaves, hosts, ["host"], spread_by="template").select(
        *_LEAF_KEY, smooth_purity(col("host_purity")).alias("purity")
    )
    return _join_lookup(
        shapes.select("shape", *_LEAF_KEY), purities, _LEAF_KEY, spread_by="shape"
    )


def _sum_label_counts(
    counts: DataFrame, keys: list[str], prefix: str = ""
) -> DataFrame:
    return counts.groupBy(keys).agg(
        *(F.sum(name).alias(prefix + name) for name in ("labels", "good"))
    )


def _join_lookup(
    rows: DataFrame, lookup: DataFrame, join_keys: list[str], spread_by: str
) -> DataFrame:
    return SkewProfile.measure(rows, join_keys, [spread_by]).join(rows, lookup, "left")
