"""License scans by diagonal voting: which license names and notices a text holds, and where.

Every run of k words of a text is hashed and joined to the places of the same run in license
templates. A match at word p of the text and word t of the template votes for the diagonal
p - t, where the template would begin. Neighbouring diagonals of long notices are merged, as a
word more or less shifts the rest. A span is verified by the different places of the template
that are found on it, so a phrase that is only repeated does not pass for the whole notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.words import NOT_ALPHANUMERIC, grams, slices, split_words


@dataclass(frozen=True)
class Template:
    """A text to look for, in lower-case words. A phrase must stand complete, a notice mostly."""

    label: str
    text: str
    phrase: bool = False


#: Names by which texts call a license.
NAMES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)
#: Whole texts, opening or characteristic sentences of common licenses, and further names.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("lgpl", "lesser general public license", phrase=True),
    Template("agpl", "affero general public license", phrase=True),
    Template("bsd", "bsd license", phrase=True),
    Template("mpl", "mozilla public license", phrase=True),
    Template("cc", "creative commons attribution", phrase=True),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject "
        "to the following conditions the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software the software is provided as is without warranty of any kind express or implied including but not limited "
        "to the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the authors or "
        "copyright holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising "
        "from out of or in connection with the software or the use or other dealings in the software",
    ),
)
PHRASE_GRAM, NOTICE_GRAM = 2, 4
#: So many words may a notice gain or lose on its way, and this share of it must be found in place.
MAX_DRIFT, MIN_SHARE = 8, 0.6


def _roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in slices(batch.column(1)):
            words = split_words(texts, NOT_ALPHANUMERIC)
            lists = []
            for size in (PHRASE_GRAM, NOTICE_GRAM):
                rolled, first = grams(words, size)
                lists.append(pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(rolled.view(np.int64))))
            ids, hashes = (batch.column(i).slice(row, len(texts)) for i in (0, 2))
            yield pa.RecordBatch.from_arrays([ids, hashes, pa.array(words.counts()), *lists], ["id", "text_hash", "n_words", "pairs", "runs"])


def _template_places(templates: tuple[Template, ...], phrase: bool) -> list[tuple[int, int, int]]:
    """Hash of each run of words, template and place, for templates of one kind."""
    places = []
    for number, template in enumerate(templates):
        if template.phrase == phrase:
            rolled, _ = grams(split_words(pa.array([template.text]), NOT_ALPHANUMERIC), PHRASE_GRAM if phrase else NOTICE_GRAM)
            places += [(h, number, at) for at, h in enumerate(rolled.view(np.int64).tolist())]
    return places


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license templates in every whole text.

    Returns one row per input row: the id, ``n_words`` and ``spans``, an array of ``template``
    (place in ``templates``), ``label``, ``first_word`` (from 0), ``last_word`` and ``share`` (of
    the template's runs of words found in place, up to 1), empty if nothing is found. Words
    are runs of digits, letters and non-ASCII characters, A-Z in lower case. A null text is
    empty. Ids may be null or repeated. Other columns are ignored, whatever their names. A
    template must have at least two words if it is a phrase and four if not.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("text_hash"))
    id_type = texts.schema["id"].dataType.simpleString()
    rolled = texts.mapInArrow(_roll, f"id {id_type}, text_hash long, n_words long, pairs array<long>, runs array<long>")

    # Rows alike in all of these have the same text, so they are scanned as one and told apart at the end.
    text = ["id", "text_hash", "n_words"]

    def votes(column: str, phrase: bool) -> DataFrame:
        # The templates are a short fixed list, so their table is sent to every task.
        places = F.broadcast(spark.createDataFrame(_template_places(templates, phrase), "run long, template int, place int"))
        return rolled.select(*text, F.posexplode(column).alias("at", "run")).join(places, "run").select(*text, "template", "at", (F.col("at") - F.col("place")).alias("diagonal"))

    sizes = F.array(*(F.lit(len(t.text.split()) - (PHRASE_GRAM if t.phrase else NOTICE_GRAM) + 1) for t in templates))
    words = F.array(*(F.lit(len(t.text.split())) for t in templates))
    labels, phrases = F.array(*(F.lit(t.label) for t in templates)), F.array(*(F.lit(t.phrase) for t in templates))

    def of(values: Column) -> Column:
        return F.element_at(values, F.col("template") + 1)

    diagonals = votes("pairs", True).union(votes("runs", False)).groupBy(*text, "template", "diagonal").agg(F.collect_set(F.col("at") - F.col("diagonal")).alias("places"))
    along = Window.partitionBy(*text, "template").orderBy("diagonal")
    near = along.rangeBetween(0, MAX_DRIFT)
    places = F.when(of(phrases), F.col("places")).otherwise(F.array_distinct(F.flatten(F.collect_list("places").over(near))))
    last = F.when(of(phrases), F.col("diagonal")).otherwise(F.max("diagonal").over(near))
    verified = (
        diagonals.select(*text, "template", "diagonal", last.alias("last"), (F.size(places) / of(sizes)).alias("share"))
        .filter(F.col("share") >= F.when(of(phrases), 1.0).otherwise(MIN_SHARE))
    )
    # A notice is found from several diagonals close to its own; they are one span.
    apart = of(phrases) | (F.col("diagonal") - F.lag("diagonal").over(along) > MAX_DRIFT)
    spans = (
        verified.withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("begins").over(along))
        .groupBy(*text, "template", "span")
        .agg(F.min("diagonal").alias("first"), F.max("last").alias("last"), F.max("share").alias("share"))
        .select(*text, F.lit(0).alias("rows"), F.struct("template", of(labels).alias("label"), F.greatest("first", F.lit(0)).cast("long").alias("first_word"), (F.least(F.col("last") + of(words), "n_words") - 1).cast("long").alias("last_word"), "share").alias("span"))
    )
    every = rolled.select(*text, F.lit(1).alias("rows"), F.lit(None).cast(spans.schema["span"].dataType).alias("span"))
    found = every.union(spans).groupBy(*text).agg(F.sum("rows").alias("rows"), F.sort_array(F.collect_list("span")).alias("spans"))
    return found.select(F.col("id").alias(id_col), "n_words", "spans", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col")
