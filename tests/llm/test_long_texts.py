"""Long texts are taken in parts: the parts must give what the whole text gives. All texts are made up for the test."""

import random

import numpy as np
import pytest
import tiktoken

from beatline.llm.byte_bpe import ByteBpe, default_vocabulary, read_rank_file
from beatline.llm.languages import most_frequent, ngrams
from beatline.llm.pretokens import encode_in_parts
from beatline.llm.quality import long_text_statistics, text_statistics
from beatline.llm.shingles import long_shingle_set, shingle_sets
from beatline.llm.token_counts import TokenCounter, frequent_lengths
from beatline.llm.tokenizer_file import FileTokenizer, read_tokenizer_file

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = [
    "it's", "we'll", "'", "naïve", "é", "東京。", "東京", "12345", "²", "_", "...", "  ", " ", "\n", "\r\n", "\t", "\x1c", " ", "ΟΣ", "İ",
    "<|endoftext|>", "<|startoftext|>", "🙂", "The", "same", "words", "again", ",", "!", "a line of text\n", "a line of text\n", "#",
]


def texts() -> list[str]:
    draw = random.Random(7)
    mixed = ["".join(draw.choice(PIECES) + draw.choice(["", " ", " "]) for _ in range(300)) for _ in range(30)]
    return [*mixed, "x" * 500, " " * 500, "\n" * 500, "few words" + " " * 300, "東京" * 200, "the same five words here " * 40]


@pytest.mark.parametrize("size", [1, 40, 333])
def test_parts_of_long_texts_give_the_same_tokens(size):
    coder = ByteBpe(read_rank_file(default_vocabulary("byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    spaced = FileTokenizer(read_tokenizer_file(default_vocabulary("byte_bpe_50k.json")), spaced=True)
    for text in texts():
        ids, counts = encode_in_parts(coder._encode, [text, "short"], size)
        assert ids.tolist() == library.encode_ordinary(text) + library.encode_ordinary("short") and counts.sum() == len(ids)
        assert encode_in_parts(spaced._encode, [text], size)[0].tolist() == spaced.tokenizer.encode(text, add_special_tokens=False).ids


def test_parts_of_long_texts_give_the_same_number_of_tokens():
    content = read_tokenizer_file(default_vocabulary("word_bpe_49k.json"))
    counter = TokenCounter(content, *frequent_lengths(content))
    for text in texts():
        assert counter.count([text], 40).tolist() == [len(counter.tokenizer.tokenizer.encode(text, add_special_tokens=False).ids)]


@pytest.mark.parametrize("size", [1, 40, 333])
def test_parts_of_long_texts_give_the_same_words_lines_and_ngrams(size):
    for text in texts():
        assert {k: v.tolist() for k, v in long_text_statistics(text, size).items()} == {k: v.tolist() for k, v in text_statistics([text]).items()}
        for words in (3, 5):
            assert sorted(long_shingle_set(text, words, size).tolist()) == sorted(shingle_sets([text], words)[0].tolist())
        values, counts = np.unique(np.concatenate(ngrams([text])[0]), return_counts=True)
        assert most_frequent(text, 300, size).tolist() == values[np.argsort(-counts, kind="stable")[:300]].tolist()
