import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import documents
from tillroll.llm.tasks import SLICE_BYTES, BoundedCache, map_texts, slice_by_size
from tillroll.llm.words import WordCache


@given(st.lists(st.integers(0, 30)), st.integers(1, 20))
def test_slices_cover_every_row_once_and_have_bounded_size(sizes, limit):
    chunks = [sizes[row_slice] for row_slice in slice_by_size(sizes, limit)]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[1:]) < limit for chunk in chunks)


def test_text_exceeding_slice_size_is_not_split(spark):
    texts = ["a", "b" * (2 * SLICE_BYTES + 1), None, "c" * SLICE_BYTES, "d"]
    lengths_df = (
        documents(spark, texts).coalesce(1).select(map_texts("text", len, "long"))
    )
    assert [row[0] for row in lengths_df.collect()] == [
        len(text or "") for text in texts
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic malformed UTF-8: a lone continuation byte between two letters.
    malformed_text = unhex(lit("618062")).cast("string")
    assert (
        spark.range(1).select(map_texts(malformed_text, str, "string")).first()[0]
        == "a�b"
    )


def test_bounded_cache_returns_values_when_full(monkeypatch):
    monkeypatch.setattr(BoundedCache, "MAX_ENTRIES", 2)
    cache = BoundedCache(len)
    assert [cache[key] for key in ("x" * 99, "a", "bb", "ccc")] == [99, 1, 2, 3]
    assert list(cache) == ["a", "bb"]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.text("abc", max_size=3), unique=True)),
    st.sampled_from([0, 60, 10**6]),
)
def test_word_cache_preserves_results_and_avoids_recomputation_within_capacity(
    batches, max_bytes
):
    computed_words = []
    cache = WordCache(
        lambda word: computed_words.append(word) or word.upper(), pa.string(), max_bytes
    )
    for words in batches:
        assert cache.each(pa.array(words, pa.large_string())).to_pylist() == [
            word.upper() for word in words
        ]
    assert max_bytes < 10**6 or len(computed_words) == len(set(computed_words))
