"""Synthetic text samples and test helpers."""

import random

SYLLABLES = {
    "north": "th er an ing st wh ed ly".split(),
    "south": "ció ña os ra mi que rr ó".split(),
    "east": "sch ung ä keit pf ie ü tz".split(),
    "west": "ка ло ни ст ов ре ть мы".split(),
}


def generate_text(seed, num_words=60, language="north"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO  three\n",
    "123 456 !!!",
    "İSTANBUL ΟΔΟΣ ǅ é ́a J̌",
    "no break wide\x1cfile\x85next line\x00nul",
    "😀 漢字 it's we'll ''s 'S\n\n\n  end  ",
    "a<|endoftext|>b  <|endoftext|>\n <|startoftext|> <|ENDOFTEXT|> c",
    "new \U0001e4d0\U0001e4d1 letters\U00031350's ꟎1",
    generate_text("long", 150_000),
    "x" * 30_000,
]

# One row per edge-case text, followed by a duplicate row, a duplicate ID and two null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, EDGE_CASE_TEXTS[4]),
    (3, "another text"),
    (None, "nameless"),
    (None, None),
]


def rows(df, *columns):
    """Collect rows as tuples in a deterministic order, independent of the query plan."""
    return sort_by_repr(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_by_repr(values):
    return sorted(values, key=repr)


def reference_connected_components(adjacency):
    """Map each node in an adjacency list to the smallest node in its connected component."""
    component_by_node = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += adjacency[node]
    return component_by_node
