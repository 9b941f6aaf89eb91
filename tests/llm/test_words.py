import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from runsift.llm.words import ALPHANUMERIC, PRESERVE_CASE, Words, winnow

TEXTS = st.lists(
    st.none() | st.text("aAb1é .\x00\t\n ", max_size=40), min_size=1, max_size=6
)


@given(TEXTS, st.booleans())
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts, preserve_case):
    pattern = (
        rb"[^\x20\x09-\x0D]+" if preserve_case else rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        re.findall(pattern, text if preserve_case else text.lower()) for text in encoded
    ]
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    words = Words.of(sliced, PRESERVE_CASE if preserve_case else ALPHANUMERIC)
    assert words.counts().tolist() == [len(matches) for matches in expected]
    all_words = [word for matches in expected for word in matches]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


def test_long_word_hash_includes_last_byte():
    text = " ".join(["x" * 5000 + "a", "x" * 5000 + "b", "x" * 5000 + "a"])
    hash_a, hash_b, duplicate_hash_a = Words.of(pa.array([text]), PRESERVE_CASE).hashes
    assert hash_a == duplicate_hash_a != hash_b


@given(
    *[
        st.lists(st.sampled_from("abc"), min_size=size, max_size=20)
        for size in (0, 13, 0)
    ]
)
@settings(deadline=None)
def test_texts_with_common_span_share_a_fingerprint(prefix, shared, suffix):
    words = Words.of(
        pa.array([" ".join(prefix + shared), " ".join(shared + suffix)]), PRESERVE_CASE
    )
    indices, fingerprints = winnow(words, 7, 13)
    in_first_text = words.text_of[indices] == 0
    assert len(
        np.intersect1d(fingerprints[in_first_text], fingerprints[~in_first_text])
    )
