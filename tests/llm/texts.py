"""Synthetic test texts, including malformed and edge-case inputs."""

import random

SYLLABLES = "an be chö do él fa gri ho in ju ka lo mi nu or pe qua ré sto ti um ve wy zu".split()


def generate_text(n_words, seed):
    """Generate a text of random pseudo-words in which bigrams rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One  two ",
    "It's 3.14, isn't it?! <|endoftext|> we'll see<|startoftext|>x <s> </s> <unk>",
    "no break em\u0085next\x1cfile\x00nul line ▁mark▁ x",
    "é ́ 각 İstanbul ΟΔΟΣ Straße ǅ ﬁ 𝔘 👩‍👩‍👧 中文 ١٢٣ ½",
    "#*$%&|<> a\na\n\n \n \na\r\n#*$%&|<> a",
    "ha " * 3_000,
    "a" * 40_000,
    "中文没有空格的长句子" * 4_000,
    generate_text(20_000, seed=0),
]
