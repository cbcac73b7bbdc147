"""Language identification by cross-parsing texts against labelled text of each language.

A text is parsed from left to right into the longest phrases that occur somewhere in a language's
sample. A suffix automaton of the sample finds them in one pass. The language in which the text needs
the fewest phrases, each weighed by the bits that name a place in the sample, wins. Labelled texts that are
not in the sample show how many phrases its language usually needs: a text that needs far more is in none.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.sampling import bounded_sample
from rowferry.llm.texts import blocks, bound_batches, code_points

UNDETERMINED = "und"
SYMBOLS = 64  # 0 stands for a run of anything but letters, the last for letters rare in all samples
HELD_OUT = 5  # one in so many labelled texts is kept out of the automata
FAR = 6  # standard deviations above the usual phrases per symbol from which on a text is in no known language
PIECE = 256  # texts are parsed in pieces of so many symbols, side by side


@dataclass
class LanguageModel:
    """Letters with a symbol of their own, and each language's automaton as (state, symbol, next state).

    ``usual`` has each language's phrases per symbol in held-out texts: mean, standard deviation (of all languages) and symbols of a text.
    """

    letters: str
    languages: list[str]
    edges: list[np.ndarray]
    lengths: list[int]
    usual: list[tuple[float, float, float]]


def symbol_table(letters: str) -> np.ndarray:
    """The symbol of every code point."""
    every = np.arange(0x110000, dtype=np.uint32)
    every[0xD800:0xE000] = 0
    table = np.where(np.char.isalpha(every.view("<U1")), SYMBOLS - 1, 0).astype(np.uint8)
    table[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
    return table


def symbols_of(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all texts, runs of 0 kept once and one 0 after each text, and each text's end."""
    lowered = [text.lower() for text in texts]
    symbols = table[code_points("\n".join(lowered) + "\n")]
    keep = np.ones(len(symbols), bool)
    keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    return symbols[keep], np.cumsum(keep)[ends - 1]


def suffix_automaton(symbols: list[int]) -> np.ndarray:
    """Edges of the smallest automaton that reads exactly the substrings of a sequence; it starts in state 0."""
    follow: list[dict[int, int]] = [{}]
    suffix, longest = [-1], [0]
    end = 0
    for symbol in symbols:
        new = len(follow)
        follow.append({})
        longest.append(longest[end] + 1)
        suffix.append(0)
        state = end
        while state >= 0 and symbol not in follow[state]:
            follow[state][symbol] = new
            state = suffix[state]
        if state >= 0:
            target = follow[state][symbol]
            if longest[target] == longest[state] + 1:
                suffix[new] = target
            else:
                split = len(follow)
                follow.append(dict(follow[target]))
                longest.append(longest[state] + 1)
                suffix.append(suffix[target])
                suffix[target] = suffix[new] = split
                while state >= 0 and follow[state].get(symbol) == target:
                    follow[state][symbol] = split
                    state = suffix[state]
        end = new
    return np.array([(s, a, t) for s, out in enumerate(follow) for a, t in out.items()], np.int32).reshape(-1, 3)


def fit_languages(documents: DataFrame, text: str = "text", lang: str = "lang", samples: int = 100,
                  sample_characters: int = 400) -> LanguageModel:
    """Learn from a bounded sample: of each language, ``samples`` texts, up to ``sample_characters`` of each.

    A quarter more texts are held out, to learn how well texts in the language fit; of a language with fewer than
    2 * HELD_OUT labelled texts none are, and every text fits it. Only the sample passes through the driver. If no row has both a text and a language, the model knows none.
    """
    spare = F.greatest(F.length(text) - sample_characters, F.lit(0))
    begin = F.pmod(F.xxhash64(text), spare + 1).cast("int") + 1
    chosen = (bounded_sample(documents.select(text, lang), lang, text, samples * HELD_OUT // (HELD_OUT - 1))
              .select(lang, F.substring(F.col(text), begin, F.lit(sample_characters)).alias("part")).collect())
    by_language: dict[str, list[str]] = {}
    for name, part in sorted(chosen):
        by_language.setdefault(name, []).append(part)
    held_out = []
    for parts in by_language.values():
        held_out.append(parts[::HELD_OUT] if len(parts) >= 2 * HELD_OUT else [])
        if held_out[-1]:
            del parts[::HELD_OUT]
    letters = Counter(c for parts in by_language.values() for part in parts for c in part.lower() if c.isalpha())
    known = "".join(sorted(c for c, _ in sorted(letters.items(), key=lambda x: (-x[1], x[0]))[:SYMBOLS - 2]))
    table = symbol_table(known)
    sequences = [symbols_of(parts, table)[0].tolist() for parts in by_language.values()]
    model = LanguageModel(known, list(by_language), [suffix_automaton(s) for s in sequences], [len(s) for s in sequences], [])
    parser = CrossParser(model) if by_language else None
    for k, parts in enumerate(held_out):
        if not parts:
            model.usual.append((np.inf, 0.0, 1.0))
            continue
        symbols, ends = symbols_of(parts, table)
        sizes = np.diff(ends, prepend=0)
        rates = parser.phrases(symbols, ends)[:, k] / sizes
        model.usual.append((float(rates.mean()), float(rates.std(ddof=1)), float(sizes.mean())))
    # A few texts tell a deviation poorly, so all languages share theirs.
    shared = float(np.sqrt(np.mean([own ** 2 for mean, own, _ in model.usual if mean < np.inf] or [0.0])))
    model.usual = [(mean, shared, size) for mean, _, size in model.usual]
    return model


class CrossParser:
    """Counts the phrases of texts in every language at once."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.table = model, symbol_table(model.letters)
        states = [int(edges[:, 2].max(initial=0)) + 1 for edges in model.edges]
        self.roots = np.cumsum([1, *states])[:-1].astype(np.int32)  # state 0 means: no such phrase
        self.follow = np.zeros((sum(states) + 1, SYMBOLS), np.int32)
        for edges, root in zip(model.edges, self.roots, strict=True):
            self.follow[edges[:, 0] + root, edges[:, 1]] = edges[:, 2] + root
        self.follow = self.follow.ravel()
        self.bits = np.log2(np.array(model.lengths) + 2.0)

    def phrases(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        starts = np.concatenate([[0], ends[:-1]])
        pieces = -(-(ends - starts) // PIECE)
        text_of = np.repeat(np.arange(len(ends)), pieces)
        first = np.cumsum(pieces) - pieces
        begins = starts[text_of] + PIECE * (np.arange(len(text_of)) - first[text_of])
        sizes = np.minimum(ends[text_of] - begins, PIECE)
        order = np.argsort(-sizes, kind="stable")  # then the pieces still running come first
        begins, sizes = begins[order], sizes[order]
        roots = self.roots[:, None]
        state = np.repeat(roots, len(begins), axis=1)
        counts = np.zeros(state.shape, np.int32)
        running = np.searchsorted(-sizes, -np.arange(PIECE), side="left")
        for step in range(int(sizes.max(initial=0))):
            n = running[step]
            symbol = symbols[begins[:n] + step].astype(np.int32)
            now = self.follow[state[:, :n] * SYMBOLS + symbol]
            ended, column = np.nonzero(now == 0)
            if len(ended):
                counts[ended, column] += state[ended, column] != self.roots[ended]
                again = self.follow[self.roots[ended] * SYMBOLS + symbol[column]]
                counts[ended, column] += again == 0
                now[ended, column] = np.where(again == 0, self.roots[ended], again)
            state[:, :n] = now
        counts += state != roots
        total = np.zeros((len(ends), len(self.roots)))
        np.add.at(total, text_of[order], counts.T)
        return total

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, its score, and whether the text fits the language."""
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        symbols, ends = symbols_of(texts, self.table)
        phrases = self.phrases(symbols, ends)
        cost = phrases * self.bits
        best = cost.argmin(axis=1)
        # The shorter a text, the more its phrases per symbol vary.
        sizes = np.diff(ends, prepend=0)
        mean, deviation, usual_size = np.array(self.model.usual)[best].T
        fits = phrases[np.arange(len(best)), best] / sizes <= mean + FAR * deviation * np.sqrt(np.maximum(1, usual_size / sizes))
        score = 1 / np.exp2(np.maximum(cost.min(axis=1, keepdims=True) - cost, -1000)).sum(axis=1)
        letters = np.diff(np.append(0, np.cumsum(symbols != 0))[np.append(0, ends)]) > 0
        names = [self.model.languages[k] if known else UNDETERMINED for k, known in zip(best, letters, strict=True)]
        return names, np.where(letters, score, 0.0), letters & fits


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct (lang, score, fits) for each text: the language that needs the fewest phrases.

    The score is that language's share of 2 ** -(bits of the parse) over all languages, from 0 to 1. It
    only compares the known languages; ``fits`` is false for texts that are in none of them. A null text, or one
    without a letter, gets the language ``und`` and score 0, and does not fit. On a tie the first
    language in alphabetical order wins. Whole texts are parsed, however long.
    """
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    parser: list[CrossParser] = []

    def predict(texts: pd.Series) -> pd.DataFrame:
        if not parser:
            parser.append(CrossParser(shared.value))
        found = [parser[0].predict(block) for block in blocks(texts)]
        return pd.DataFrame({"lang": [name for names, _, _ in found for name in names],
                             "score": np.concatenate([scores for _, scores, _ in found]) if found else np.zeros(0),
                             "fits": np.concatenate([fits for _, _, fits in found]) if found else np.zeros(0, bool)})

    return F.pandas_udf(predict, "lang string, score double, fits boolean")(text)
