"""Asking a model about reader questions. Questions and answers are made up for the tests."""

from __future__ import annotations

from folio.operators.questions import ask_model
from folio.session import scratch_path

QUESTIONS = [(1, "tides?"), (2, "tides?"), (3, "Tides?"), (4, " tides?"), (5, "BOOM"), (6, None), (7, ""), (8, "silent")]


def test_each_text_is_asked_once_until_it_has_an_answer(spark):
    asked = spark.sparkContext.accumulator(0)
    frame = spark.createDataFrame(QUESTIONS, "question_id long, text string").repartition(3)
    out = scratch_path(spark, "test-model")

    def model(text):
        asked.add(1)
        if text == "BOOM":
            raise RuntimeError("no answer")
        return None if text == "silent" else f"\u00a0{text} x\n"

    for texts_per_step in (2, 100):
        got = {r.question_id: (r.query, r.failed) for r in ask_model(frame, model, out, texts_per_step).collect()}
        assert got == {1: ("tides? x", False), 2: ("tides? x", False), 3: ("Tides? x", False), 4: ("tides? x", False),
                       5: (None, True), 6: (None, True), 7: ("x", False), 8: (None, True)}
    assert asked.value == 6 + 2  # the second run asks only the two that failed
    later = {r.question_id: r.query for r in ask_model(frame, lambda text: "later", out).collect()}
    assert later[5] == later[8] == "later" and later[1] == "tides? x"
