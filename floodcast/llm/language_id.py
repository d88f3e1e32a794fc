"""Language identification by a small convolutional network over bytes.

A text's UTF-8 bytes are cut into windows of fixed length. Every byte has a learned
vector; filters of several widths slide over them, the largest response of each
filter in the window goes into a softmax over the languages, and a text's
prediction is the mean over all of its windows. The network is trained in numpy on
a bounded sample of labelled texts and applied by Spark tasks in batches of windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.llm.common import uniform

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBED = 8
#: Bound of the training sample: documents per language, and windows of each.
TRAIN_DOCS, DOC_WINDOWS = 1500, 2
#: Documents drawn before the bound applies, as a multiple of it; covers the error of the estimated counts.
DRAWN = 1.4
UNKNOWN = "und"
BATCH = 256


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages`` names the outputs."""

    languages: list[str]
    embed: np.ndarray  # (256, EMBED)
    filters: np.ndarray  # (widest * EMBED, filters); narrower filters are zero beyond their width
    bias: np.ndarray
    dense: np.ndarray  # (filters, languages)
    offset: np.ndarray

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """The vectors under the widest filter at each place: (window, place, widest * EMBED)."""
        widest = max(WIDTHS)
        x = np.zeros((len(windows), WINDOW + widest - 1, EMBED), dtype=np.float32)
        x[:, :WINDOW] = self.embed[windows]
        rows, _, unit = x.strides[0], x.strides[1], x.strides[2]
        view = np.lib.stride_tricks.as_strided(x, (len(windows), WINDOW, widest * EMBED), (rows, EMBED * unit, unit))
        return np.ascontiguousarray(view)

    def responses(self, patches: np.ndarray) -> np.ndarray:
        return (patches.reshape(-1, patches.shape[2]) @ self.filters).reshape(*patches.shape[:2], -1)

    def classify(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.dense + self.offset
        e = np.exp(scores - scores.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """(window, language) for windows of bytes, in batches of bounded size."""
        parts = [windows[i : i + BATCH] for i in range(0, len(windows), BATCH)]
        return np.concatenate([self.classify(self.responses(self.patches(w)).max(axis=1)) for w in parts])


def to_windows(data: bytes) -> np.ndarray:
    """The bytes in rows of ``WINDOW``, the last one filled up with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), dtype=np.uint8).reshape(rows, WINDOW)


def train(windows: np.ndarray, labels: list[str], epochs: int = 12, rate: float = 0.004, seed: int = 5) -> ByteNetwork:
    """Fit the network with Adam; languages weigh alike, however many windows each has."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    weight = (len(y) / len(languages) / np.bincount(y))[y].astype(np.float32)
    mask = np.concatenate([np.repeat((np.arange(max(WIDTHS)) < w)[:, None], FILTERS, axis=1) for w in WIDTHS], axis=1)
    mask = np.repeat(mask, EMBED, axis=0).astype(np.float32)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    count = mask.shape[1]
    net = ByteNetwork(
        languages, normal(256, EMBED, scale=0.5), normal(*mask.shape, scale=0.25) * mask, np.zeros(count, np.float32),
        normal(count, len(languages), scale=0.2), np.zeros(len(languages), np.float32),
    )
    names = ("embed", "filters", "bias", "dense", "offset")
    moments = {k: (np.zeros_like(getattr(net, k)), np.zeros_like(getattr(net, k))) for k in names}
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // 64)):
            x = windows[rows]
            patches = net.patches(x)
            responses = net.responses(patches)
            at = responses.argmax(axis=1)  # the place where each filter responds most
            pooled = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
            hidden = np.maximum(pooled + net.bias, 0)
            error = net.classify(pooled)
            error[np.arange(len(rows)), y[rows]] -= 1
            error *= weight[rows, None] / len(rows)
            back = (error @ net.dense.T) * (hidden > 0)
            under = patches[np.arange(len(rows))[:, None], at]  # (window, filter, widest * EMBED)
            embed = np.zeros_like(net.embed)
            to_bytes = (back[:, :, None] * net.filters.T).reshape(*back.shape, max(WIDTHS), EMBED)
            places = at[:, :, None] + np.arange(max(WIDTHS))
            inside = places < WINDOW
            np.add.at(embed, x[np.arange(len(rows))[:, None, None], np.minimum(places, WINDOW - 1)], to_bytes * inside[..., None])
            gradients = {
                "embed": embed, "filters": np.einsum("nf,nfk->kf", back, under) * mask, "bias": back.sum(axis=0),
                "dense": hidden.T @ error, "offset": error.sum(axis=0),
            }
            step += 1
            for k, g in gradients.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                setattr(net, k, (getattr(net, k) - change).astype(np.float32))
    return net


def training_windows(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[np.ndarray, list[str]]:
    """Windows of at most ``TRAIN_DOCS`` documents per language, chosen by a hash of the id, and their languages."""
    taught = labelled.filter(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    ids = taught.groupBy(lang_col).agg(F.approx_count_distinct(id_col)).collect()
    if not ids:
        return np.zeros((0, WINDOW), np.uint8), []
    # A share of each language that surely holds enough documents is drawn first, so no task sorts a whole language.
    share = F.create_map(*(F.lit(x) for lang, count in ids for x in (lang, DRAWN * TRAIN_DOCS / max(1, count))))
    data = F.encode(F.col(text_col), "UTF-8")
    room = F.greatest(F.octet_length(text_col) - WINDOW, F.lit(0))
    cuts = [data.substr((uniform(i, id_col) * room).cast("int") + 1, F.lit(WINDOW)) for i in range(DOC_WINDOWS)]
    rows = (
        taught.filter(uniform(-1, id_col) <= share[F.col(lang_col)])
        .groupBy(F.col(lang_col).alias("lang"), uniform(-1, id_col).alias("at"), F.col(id_col).alias("id"))
        .agg(F.min(F.array(*cuts)).alias("cuts"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("at", "id")))
        .filter(F.col("n") <= TRAIN_DOCS)
        .orderBy("lang", "n")
        .collect()
    )
    cuts = [(bytes(c), r["lang"]) for r in rows for c in r["cuts"] if c]
    return np.concatenate([to_windows(c) for c, _ in cuts]), [lang for _, lang in cuts]


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(
    docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, learned from the rows of ``labelled``.

    Rows of ``labelled`` without a language or a letter teach nothing. ``lang_pred`` is one
    of the learned values and ``score`` its mean probability over the whole text. A null
    text, a text without a letter, and every text if nothing could be learned get ``und``
    and 0. Only the text decides, so repeated rows agree.
    """
    windows, labels = training_windows(labelled, id_col, text_col, lang_col)
    if not labels:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    network = train(windows, labels)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                data = (text or "").encode("utf-8")
                rows = to_windows(data)
                share = np.full(len(rows), WINDOW)
                share[-1] = max(1, len(data) - WINDOW * (len(rows) - 1))
                mean = share @ network.probabilities(rows).astype(np.float64) / share.sum()
                found.append((network.languages[mean.argmax()], min(1.0, float(mean.max()))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    known = has_letter(F.col(text_col))
    guessed = docs.withColumn("__guess", predict(text_col))
    return guessed.withColumns(
        {
            "lang_pred": F.when(known, F.col("__guess")["lang"]).otherwise(UNKNOWN),
            "score": F.when(known, F.col("__guess")["score"]).otherwise(0.0),
        }
    ).drop("__guess")
