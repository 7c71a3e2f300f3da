import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.texts import Spans, TextBatch, slice_by_bytes
from tests.llm.corpus import extract_words

text_batches = st.lists(
    st.none() | st.text("ab é学😀—\n\t\x00", max_size=30), min_size=1, max_size=6
)
hypothesis_settings = settings(deadline=None, database=None)


def spans_to_strings(spans: Spans) -> list[list[str]]:
    strings = spans.strings().to_pylist()
    return [strings[start:end] for start, end in zip(spans.bounds, spans.bounds[1:])]


@hypothesis_settings
@given(text_batches)
def test_tokenization_matches_python_reference(batch):
    texts = TextBatch(pa.array(["left out", *batch], pa.string())[1:])
    assert spans_to_strings(texts.words()) == [extract_words(text) for text in batch]
    assert spans_to_strings(texts.lines()) == [
        (text or "").split("\n") for text in batch
    ]
    assert spans_to_strings(texts.characters()) == [list(text or "") for text in batch]
    assert spans_to_strings(texts.runs(texts.letter_mask())) == [
        extract_words(text, r"[^\W\d_]+") for text in batch
    ]


@hypothesis_settings
@given(text_batches)
def test_span_hashes_are_equal_iff_strings_are_equal(batch):
    lines = TextBatch(pa.array(batch * 2, pa.string())).lines()
    strings = lines.strings().to_pylist()
    hashes = lines.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_slices_cover_all_values_without_splitting_any():
    column = pa.array(["a" * 6, None, "b" * 6, "c" * 50, "", "d"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in slice_by_bytes(column, 10)
    ] == [(0, 3), (3, 4), (4, 6)]
    assert list(slice_by_bytes(column[:0], 10)) == []
