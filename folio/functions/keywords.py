"""Keyword signals behind the quality rules.

Matching is by substring of the case-folded text, so 'asymmetric' counts as
'metric' and 'datasets' as 'dataset'; each keyword counts at most once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Evaluation keywords counted in the abstract.
EVALUATION_KEYWORDS = ["evaluation", "experiment", "benchmark", "ablation", "baseline", "dataset", "metric"]
# Marketing words that cost points in the title or abstract.
HYPE_KEYWORDS = ["revolutionary", "groundbreaking", "first ever", "first-ever"]
# Words of a framework or position paper, penalized when there is no evaluation.
FRAMEWORK_KEYWORDS = ["framework", "perspective"]
# Words of a limitations section.
LIMITATION_KEYWORDS = ["limitation", "assumption", "constraint"]
ABLATION_KEYWORDS = ["ablation", "baseline"]
DATASET_KEYWORDS = ["dataset", "benchmark"]

# Publication signal in the comments: accepted, to appear, camera-ready or proceedings.
ACCEPTED_PATTERN = r"(?iu)(accepted|to appear|camera[- ]?ready|proceedings)"


def count_keywords(folded: Column, keywords) -> Column:
    """How many of ``keywords`` occur in the folded text (each at most once)."""
    return reduce(lambda a, b: a + b, [folded.contains(k).cast("int") for k in keywords])


def contains_any(folded: Column, keywords) -> Column:
    """Whether any of ``keywords`` occurs in the folded text."""
    return reduce(lambda a, b: a | b, [folded.contains(k) for k in keywords])


def accepted(comments: Column) -> Column:
    return F.coalesce(comments, F.lit("")).rlike(ACCEPTED_PATTERN)
