import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starsift.llm import jobs, tokenising
from starsift.llm.tokenising import Vocabulary, load_vocabulary
from tests.llm.corpus import prose, token_ids

PARTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000\u0301\uffff",
    " ",
    " ",
    "\n",
    "'s",
    "<|endoftext|>",
]
PARTS += ["a", "The", "12", "é", "Σ", "İ", "中", "の", "😀", "!", "<"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=14).map("".join) | st.text(
    max_size=20
)


def encode_to_lists(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts]).slice(1))
    return [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, jobs.STORAGE_TOKENIZER])
def test_token_ids_match_whole_text_encoding(spark, name):
    vocabulary = load_vocabulary(spark, name, 2)

    @settings(max_examples=400, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=8))
    def assert_matches_reference(texts):
        assert encode_to_lists(vocabulary, texts) == [
            token_ids(name, text) for text in texts
        ]

    assert_matches_reference()


def test_token_ids_are_unchanged_when_cache_is_full(spark, monkeypatch):
    monkeypatch.setattr(tokenising, "_CACHE_BYTES", 5000)
    vocabulary = load_vocabulary(spark, jobs.STORAGE_TOKENIZER, 2)
    for text in (prose(seed % 4, 300) for seed in range(10)):
        assert encode_to_lists(vocabulary, [text]) == [
            token_ids(jobs.STORAGE_TOKENIZER, text)
        ]


def test_encodes_whole_text_when_tokens_span_word_boundaries():
    tokenizer = Tokenizer(models.BPE({"s": 0, " ": 1, "s ": 2}, [("s", " ")]))
    vocabulary = Vocabulary(tokenizer.to_str(), end_id=4)
    assert encode_to_lists(vocabulary, ["s s"]) == [[2, 0, 4]] and vocabulary.bits == 3
