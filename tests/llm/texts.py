"""Synthetic test texts and brute-force helpers for computing expected operator results."""

import random
from collections.abc import Callable, Sequence

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "one",
    "two  words",
    "  Leading and trailing  \n\n",
    "ΟΔΟΣ İstanbul Straße é ́x ǅ",
    "情報理論は面白い 🙂🙃 \U0010fffd",
    "nul\x00byte �  no break\x85 ▁mark",
    "it's <|endoftext|> <s> </s> <unk> <0x41> 12345",
    "line;\r\nline}\r\n" + " " * 40 + "indented",
    "e.g., stop... it's.' <|endoftext|>, no,way.,",
    "a" * 3000,
]


def make_random_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate ``num_words`` space-separated words from random syllables."""
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly selected words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = make_random_text(rng, 1) + "x"
    return " ".join(words)


def brute_force_connected_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each node's degree and the minimum ID in its connected component by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    component_ids = list(ids)
    while component_ids != (
        updated_ids := [
            min(component_ids[other] for other in [node, *neighbours[node]])
            for node in nodes
        ]
    ):
        component_ids = updated_ids
    return list(zip(map(len, neighbours), component_ids))
