"""The string kernel against its definition."""

import numpy as np
import pyarrow as pa
import pytest

from turnstile.llm import toxicity
from turnstile.llm.words import word_blocks


def test_kernel_against_brute_force():
    """Likeness as defined: shared triples of letters, weighted down by what they skip."""

    def triples(word):
        out = {}
        for i in range(len(word)):
            for j in range(i + 1, min(i + 4, len(word))):
                for k in range(j + 1, min(j + 4, len(word))):
                    code = word[i] + word[j] + word[k]
                    out.setdefault(code, []).append(toxicity.SKIP_WEIGHT ** (k - i - 2))
        norm = max(1.0, sum(w * w for v in out.values() for w in v) ** 0.5)
        return {code: sum(v) / norm for code, v in out.items()}

    words = ["garden", "gardens", "gxarden", "river", "warden", "stone"]
    names, rows, weights = toxicity._landmarks(words)
    assert names[0] == "garden" and "stone" in names
    split = next(word_blocks(pa.array([" ".join(words)])))[2]
    alike = toxicity.likeness(split, np.arange(len(words)), rows, weights)
    for i, word in enumerate(words):
        for j, name in enumerate(names):
            own, other = triples(word), triples(name)
            want = sum(w * other.get(code, 0) for code, w in own.items())
            assert alike[i, j] == pytest.approx(want, abs=1e-5) or (alike[i, j] == 0 and want < toxicity.LEAST_LIKENESS)
