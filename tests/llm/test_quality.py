import numpy as np

from tidewater.llm import quality


def test_long_texts_are_told_apart_like_short_ones():
    """The texts are made up of random words."""
    rng = np.random.default_rng(7)
    words = {side: [f"{side}{rng.integers(1e9):x}" for _ in range(1_500)] for side in ("good", "bad")}

    def text(side: str, count: int) -> bytes:
        return " ".join(rng.choice(words[side], count)).encode()

    good, bad = (quality.dictionary([text(side, 60) for _ in range(1_500)]) for side in ("good", "bad"))
    short, long = (quality.features([text("good", n), text("bad", n)], good, bad) for n in (300, 100_000))
    assert short[0] > 0 > short[1]
    assert long[0] > short[0] / 2 and long[1] < short[1] / 2
