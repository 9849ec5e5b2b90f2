"""Token counts against encoding texts directly, long white space included."""

from __future__ import annotations

import base64
import random

import tiktoken

from latelabel.llm import token_counts


def test_long_white_space_gives_the_same_tokens():
    with open(token_counts.tokenizer_file(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file) if token}
    direct = tiktoken.Encoding("direct", pat_str=token_counts.SPLIT, mergeable_ranks=ranks, special_tokens={})
    count, rnd = token_counts.encoders(ranks), random.Random(1)
    blank = lambda n, kinds: "".join(rnd.choice(kinds) for _ in range(n))
    for kinds in (" ", "\n", " \n\t", " \u00a0\n\n\x1c\u3000"):
        for n in (999, 1_000, 1_001, 3_000):
            for text in (blank(n, kinds), f"one{blank(n, kinds)}two", f" é{blank(n, kinds)}{blank(n, kinds)}\x1fx", f"{blank(n, kinds)}. {blank(n, kinds)}"):
                assert count(text) == len(direct.encode_ordinary(text))
    assert count("a" + " " * 1_000_000 + "b") == 999_999 + 2
