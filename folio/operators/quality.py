"""Two-level quality filter: a hard gate and a ten-rule explainable score.

Level 1 (the gate) asks for a publication signal and evidence of evaluation.
Level 2 scores every paper, gate failures included, and lists the rules that fired.
All rules are Column expressions evaluated in one projection, so scoring a table is
a single narrow, code-generated stage with no shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.config import DEFAULT_MAX_AGE_DAYS, DEFAULT_MIN_SCORE, as_of_literal
from folio.functions import keywords as K
from folio.functions.links import has_code_link
from folio.functions.text import fold_case, paper_version

# The ten score rules in order: signal column, points and the label listed in score_details.
SCORE_RULES = [
    ("accepted", 30, "+30 接收信号"),
    ("published", 20, "+20 DOI/期刊引用"),
    ("strong_evidence", 15, "+15 强实证(评估词>=3)"),
    ("ablation_baseline", 10, "+10 消融/基线实验"),
    ("dataset_benchmark", 10, "+10 数据集/基准测试"),
    ("code_link", 10, "+10 代码链接"),
    ("limitations", 5, "+5 局限性讨论"),
    ("revised", 5, "+5 多版本迭代"),
    ("hype", -10, "-10 夸大营销词"),
    ("framework_only", -25, "-25 纯框架无评估"),
]
SCORE_LABELS = [label for _, _, label in SCORE_RULES]


def signal_columns(df: DataFrame) -> dict[str, Column]:
    """Named boolean and count signals of every rule, computed from the paper columns.

    NULL text counts as '' and NULL lists as [].
    """
    abstract = fold_case(F.col("abstract"))
    title = fold_case(F.col("title"))
    doi = F.coalesce(F.col("doi"), F.lit(""))
    journal = F.coalesce(F.col("journal_ref"), F.lit(""))
    return {
        "eval_keywords": K.count_keywords(abstract, K.EVALUATION_KEYWORDS),
        "accepted": K.accepted(F.col("comments")),
        "has_doi_or_journal": (doi != F.lit("")) | (journal != F.lit("")),
        "ablation_baseline": K.contains_any(abstract, K.ABLATION_KEYWORDS),
        "dataset_benchmark": K.contains_any(abstract, K.DATASET_KEYWORDS),
        "code_link": has_code_link(F.col("abstract"), F.col("comments"), F.col("links")),
        "limitations": K.contains_any(abstract, K.LIMITATION_KEYWORDS),
        "revised": paper_version(F.col("id")) >= 2,
        "hype": K.contains_any(abstract, K.HYPE_KEYWORDS) | K.contains_any(title, K.HYPE_KEYWORDS),
        "framework": K.contains_any(abstract, K.FRAMEWORK_KEYWORDS),
    }


def with_signals(df: DataFrame, prefix: str = "_q_") -> DataFrame:
    """Add the rule signals as prefixed columns (one projection)."""
    sig = signal_columns(df)
    return df.select("*", *[c.alias(prefix + n) for n, c in sig.items()])


def with_quality(df: DataFrame) -> DataFrame:
    """Add gate and score columns to a paper-shaped frame.

    Adds ``eval_keywords``, ``accepted``, ``gate_passed``, ``raw_score`` and replaces
    ``score`` and ``score_details`` with today's rules; every other column is kept.
    """
    p = "_q_"
    s = with_signals(df, p)
    n = F.col(p + "eval_keywords")
    fired = {
        "accepted": F.col(p + "accepted"),
        "published": F.col(p + "has_doi_or_journal"),
        "strong_evidence": n >= 3,
        "ablation_baseline": F.col(p + "ablation_baseline"),
        "dataset_benchmark": F.col(p + "dataset_benchmark"),
        "code_link": F.col(p + "code_link"),
        "limitations": F.col(p + "limitations"),
        "revised": F.col(p + "revised"),
        "hype": F.col(p + "hype"),
        "framework_only": F.col(p + "framework") & (n == 0),
    }
    raw = reduce(
        lambda a, b: a + b,
        [F.when(fired[name], F.lit(points)).otherwise(F.lit(0)) for name, points, _ in SCORE_RULES],
    )
    details = F.array_compact(F.array(*[F.when(fired[name], F.lit(label)) for name, _, label in SCORE_RULES]))
    gate = (F.col(p + "accepted") | F.col(p + "has_doi_or_journal") | (n >= 3)) & (n >= 2)
    keep = [c for c in df.columns if c not in ("score", "score_details", "eval_keywords", "accepted",
                                               "gate_passed", "raw_score")]
    return s.select(
        *keep,
        n.cast("int").alias("eval_keywords"),
        F.col(p + "accepted").alias("accepted"),
        gate.alias("gate_passed"),
        raw.cast("int").alias("raw_score"),
        F.least(F.greatest(raw, F.lit(0)), F.lit(100)).cast("int").alias("score"),
        details.alias("score_details"),
    )


def quality_gate(papers: DataFrame) -> DataFrame:
    """Level 1 per paper: evaluation keyword count, acceptance signal and the verdict."""
    q = with_quality(papers)
    return q.select("id", "eval_keywords", "accepted", F.col("gate_passed").alias("passed"))


def quality_score(papers: DataFrame) -> DataFrame:
    """Level 2 per paper: raw and clamped score and the labels of fired rules, in rule order."""
    return with_quality(papers).select("id", "raw_score", "score", "score_details")


def keyword_signals(papers: DataFrame) -> DataFrame:
    """The explainable keyword flags behind the rules, one row per paper."""
    s = with_signals(papers)
    return s.select(
        "id",
        F.col("_q_eval_keywords").cast("int").alias("eval_keywords"),
        F.col("_q_ablation_baseline").alias("ablation_baseline"),
        F.col("_q_dataset_benchmark").alias("dataset_benchmark"),
        F.col("_q_limitations").alias("limitations"),
        F.col("_q_hype").alias("hype"),
        F.col("_q_framework").alias("framework"),
    )


def detect_code_links(papers: DataFrame) -> DataFrame:
    """Whether each paper points to a source-code repository."""
    return papers.select("id", has_code_link(F.col("abstract"), F.col("comments"), F.col("links")).alias("has_code_link"))


def paper_versions(papers: DataFrame) -> DataFrame:
    """Version number of each paper, derived from its id."""
    return papers.select("id", paper_version(F.col("id")).alias("version"))


def recent_condition(updated_at: Column, as_of=None, max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> Column:
    """Recency test: strictly after as_of minus max_age_days days; always true when max_age_days <= 0."""
    if max_age_days is None or max_age_days <= 0:
        return F.lit(True)
    cutoff = as_of_literal(as_of) - F.make_interval(days=F.lit(int(max_age_days)))
    return F.coalesce(updated_at > cutoff, F.lit(False))


def filter_recent(papers: DataFrame, as_of=None, max_age_days: int = DEFAULT_MAX_AGE_DAYS) -> DataFrame:
    """Keep rows updated strictly after the cutoff; NULL times are dropped unless the filter is off."""
    if max_age_days is None or max_age_days <= 0:
        return papers
    return papers.where(recent_condition(F.col("updated_at"), as_of, max_age_days))


def filter_passed(papers: DataFrame, min_score: int = DEFAULT_MIN_SCORE) -> DataFrame:
    """Rows that pass the gate with score >= min_score, scored by today's rules."""
    q = with_quality(papers)
    return q.where(F.col("gate_passed") & (F.col("score") >= F.lit(int(min_score))))


def digest_rows(scored: DataFrame) -> DataFrame:
    """Report rows of scored papers: score, UTC date, joined reasons and arXiv-style URLs."""
    from folio.functions.timefmt import utc_date_string

    return scored.select(
        "id",
        "title",
        "score",
        utc_date_string(F.col("updated_at")).alias("updated"),
        F.array_join(F.coalesce(F.col("score_details"), F.array().cast("array<string>")), ", ").alias("details"),
        F.concat(F.lit("https://arxiv.org/abs/"), F.col("id")).alias("abstract_url"),
        F.concat(F.lit("https://arxiv.org/pdf/"), F.col("id"), F.lit(".pdf")).alias("pdf_url"),
    )


def paper_digest(
    papers: DataFrame,
    as_of=None,
    max_age_days: int = DEFAULT_MAX_AGE_DAYS,
    min_score: int = DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Which recent papers pass the quality filter, and why: one report row per kept paper."""
    return digest_rows(filter_passed(filter_recent(papers, as_of, max_age_days), min_score))
