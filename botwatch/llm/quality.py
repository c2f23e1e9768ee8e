"""Judge document quality from the text and from the site it came from.

A logistic model of writing style gives each document's own evidence. Sites and
paths within them get posteriors by empirical Bayes: the mean of their documents'
evidence, shrunk towards the level above by how few documents they have.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.features import STYLE_FEATURES, style
from botwatch.llm.tables import likely_among, map_batches, saved

#: Documents that a level's prior counts for.
PRIOR_DOCUMENTS = 20.0
#: How far the site's posterior moves a document's own evidence, in log-odds.
SITE_WEIGHT = 0.25


def labelled(docs: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Documents (doc_id, text) that have a label of 0 or 1, with it as ``label``; of several the largest counts."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isin(0, 1))
             .groupBy("doc_id").agg(F.max(column).cast("int").alias("label")))
    return likely_among(docs.select("doc_id", "text"), known, "doc_id").join(known, "doc_id")


def train_logistic(rows: DataFrame, penalty: float = 0.05, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method with a ridge penalty, from rows of features ``x`` and a ``label`` of 0 or 1.

    Each step adds up slopes and curvatures of all rows where they lie.
    """
    w = np.zeros(STYLE_FEATURES)
    for _ in range(steps):
        def task(batches, w=w):
            total = np.zeros((len(w) + 1, len(w)))
            for batch in batches:
                x = batch["x"].flatten().to_numpy().reshape(-1, len(w)).astype(float)
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total[0] += x.T @ (p - batch["label"].to_numpy())
                total[1:] += (x * (p * (1 - p))[:, None]).T @ x
            yield {"cell": np.arange(total.size), "value": total.ravel()}

        sums = map_batches(rows, task, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        total = sums.sort_by("cell")["value"].to_numpy().reshape(-1, len(w))
        move = np.linalg.solve(total[1:] + penalty * np.eye(len(w)), total[0] + penalty * w)
        w = w - move
        if np.abs(move).max() < 1e-6:
            break
    return w


def train(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Style weights from all documents (doc_id, text) with labels (doc_id, quality of 0 or 1).

    Without labels of both kinds every document is judged good.
    """
    def task(batches):
        for batch in batches:
            _, texts, y = (c.to_pylist() for c in batch.columns)
            yield {"label": y, "x": [style(t) for t in texts]}

    rows = saved(map_batches(labelled(docs, labels, "quality"), task, "label int, x array<float>"), "labelled_styles")
    if rows.select("label").distinct().count() < 2:
        return np.eye(1, STYLE_FEATURES)[0] * 3
    return train_logistic(rows)


def judge(docs: DataFrame, weights: np.ndarray, prior_documents: float = PRIOR_DOCUMENTS,
          site_weight: float = SITE_WEIGHT) -> DataFrame:
    """One row per document (doc_id, text, source): its evidence, its site's and the verdict.

    ``source`` is read as ``host/path`` or as a URL; null is a site of its own. A
    document's own evidence doesn't count again in its site's. Null and empty
    texts are judged by the model like any other. Repeated rows each give a row.
    Returns doc_id, evidence, host_posterior, path_posterior, quality (0 to 1) and good.
    """
    def task(batches):
        for batch in batches:
            ids, texts, sources = (c.to_pylist() for c in batch.columns)
            x = np.array([style(t) for t in texts]).reshape(len(texts), -1)
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -12, 12))) if len(texts) else []
            yield {"doc_id": ids, "path": sources, "evidence": p}

    own = saved(map_batches(docs.select("doc_id", "text", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source")),
                            task, "doc_id long, path string, evidence double"), "evidence")
    paths = own.groupBy("path").agg(F.count("*").alias("n"), F.sum("evidence").alias("good"))
    # The host of a URL stands behind its scheme.
    host = F.lower(F.substring_index(F.regexp_replace("path", "^[A-Za-z][A-Za-z0-9+.-]*://", ""), "/", 1))
    paths = paths.withColumn("host", host)
    hosts = paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    mean = own.agg(F.avg("evidence")).first()[0] or 0.5

    def shrunk(good, n, prior):
        """What the other documents of a level say, shrunk towards the level above."""
        return (F.col(good) - F.col("evidence") + prior_documents * prior) / (F.col(n) - 1 + prior_documents)

    sites = paths.join(hosts, "host").drop("host")
    judged = (own.join(sites, "path").withColumn("host_posterior", shrunk("host_good", "host_n", F.lit(mean)))
              .withColumn("path_posterior", shrunk("good", "n", F.col("host_posterior"))))

    def log_odds(p):
        return F.log(p / (1 - p))

    site = log_odds(F.col("path_posterior")) - log_odds(F.lit(mean))
    quality = 1 / (1 + F.exp(-(log_odds(F.col("evidence")) + site_weight * site)))
    return judged.select("doc_id", "evidence", "host_posterior", "path_posterior",
                                          quality.alias("quality"), (quality >= 0.5).alias("good"))
