"""Small builders of paper-shaped test frames."""

from __future__ import annotations

import datetime as dt

from folio.schema import PAPER, STORED_PAPER

UTC = dt.timezone.utc


def paper(id="2301.00001v1", title="Test Paper", abstract="", authors=("A. Author",), categories=("cs.LG",),
          updated_at=dt.datetime(2024, 1, 1, tzinfo=UTC), comments="", doi="", journal_ref="", links=(),
          score=0, score_details=(), created_at=None):
    row = dict(id=id, title=title, abstract=abstract, authors=list(authors) if authors is not None else None,
               categories=list(categories) if categories is not None else None, updated_at=updated_at,
               comments=comments, doi=doi, journal_ref=journal_ref,
               links=[dict(url=u, type=t, title=ti) for u, t, ti in links] if links is not None else None,
               score=score, score_details=list(score_details) if score_details is not None else None)
    if created_at is not None:
        row["created_at"] = created_at
    return row


def papers_df(spark, rows, stored=False):
    schema = STORED_PAPER if stored else PAPER
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)
