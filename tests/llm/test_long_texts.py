"""Token counts of texts that several tasks count in pieces."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from tumbleweed.llm import token_counts
from tumbleweed.llm.arrow import tokenizer_file


def test_long_texts_are_counted_in_pieces(spark):
    """The texts are made up; some are cut within words, special tokens, accents or white space."""
    words = "It's a long-winded  Story, n° 12<|endoftext|>about é Σίσυφος\n\n　and 漢字 <|endoftext|> 😀 "
    texts = [words * 40, words * 40, " " * 100, "x" * 150, words + "y" * 90 + " " + words, "short", "", None, "a" * 50]
    texts += [" " + words[n:] * 3 for n in range(20)]
    docs = spark.createDataFrame([(n % 25, text) for n, text in enumerate(texts)], "doc_id long, text string")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = [(n % 25, len(library.encode(text or "", add_special_tokens=False).ids)) for n, text in enumerate(texts)]
    definition = tokenizer_file("word_bpe_49k.json")
    for piece in (50, 37):
        found = token_counts.document_lengths(docs, definition, piece=piece).collect()
        assert sorted((row.doc_id, row.n_tokens) for row in found) == sorted(want)
