"""Special tokens named in a text."""

from __future__ import annotations

import os

from shelfwise.llm.tokens import encoder


def test_named_special_token_is_one_id():
    assert encoder(os.environ["TOKENIZER_DIR"])("<|endoftext|>") == [50256]
