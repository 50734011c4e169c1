"""Tests for secret scanning. All credentials are fake, and most are randomly generated."""

import hashlib
import random
import re

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    randomness_p_values,
)
from tests.support import values

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
NON_SECRETS = [
    "internationalisations",
    "getElementByIdentifier",
    "AbstractSingletonProxyFactoryBean",
    "test_parse_response_v2_final",
    "org/questions/12345/how-to",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "aA1" * 10,
    "-" * 40,
]


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def find_secret_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_p_values_of_random_strings_are_approximately_uniform(encoding):
    p_values = randomness_p_values(keys(encoding, 40, 4000))
    assert (p_values < 0.002).mean() < 0.01
    assert (p_values < 0.1).mean() == pytest.approx(0.1, abs=0.03)
    assert infer_encoding(keys(encoding, 2000, 1)[0]) == encoding


def test_each_randomness_test_detects_its_target_pattern():
    (key,) = keys("base62", 60, 1)
    non_random_tokens = {
        "symbols": key[:6] * 10,
        "classes": key.lower(),
        "runs": "".join(
            sorted(key, key=lambda symbol: (symbol.isdigit(), symbol.isupper()))
        ),
        "serial": "".join(sorted(key)),
    }
    for name, token in non_random_tokens.items():
        key_p_value, token_p_value = run_randomness_tests(
            [key, token], ENCODINGS["base62"]
        )[name]
        assert token_p_value < 1e-4 < 0.01 < key_p_value
