"""The words of a training sample, on texts made up for the test."""

import pandas as pd

from transit_analytics.llm.toxicity import TEXTS_AT_ONCE, distinct_words


def test_words_leave_in_small_frames():
    texts = pd.DataFrame({"part": 0, "label": 1, "text": ["One two two"] * (2 * TEXTS_AT_ONCE + 1)})
    frames = list(distinct_words(iter([texts])))
    assert [len(f) for f in frames] == [3 * TEXTS_AT_ONCE] * 2 + [3]
    assert set(frames[-1]["word"]) == {"one", "two", ""}
