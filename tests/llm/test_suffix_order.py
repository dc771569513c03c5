"""The linear suffix order against sorting the suffixes themselves."""

import random

from balcao.llm.suffix_order import suffix_order


def test_like_sorting_suffixes():
    rng = random.Random(3)
    texts = [[], [4], [1] * 30, [1, 2] * 20, [2, 1] * 20, list(range(20)), list(b"abracadabra abracadabra")]
    for _ in range(2000):
        letters = rng.randrange(1, 6)
        texts.append([rng.randrange(letters) for _ in range(rng.randrange(40))])
    for text in texts:
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])
