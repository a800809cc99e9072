"""Detect license notices with an exact set-similarity join, using only built-in Spark functions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from funnelmart.llm.containment import (
    ContainmentResult,
    find_contained_patterns,
    split_normalized_words,
)
from funnelmart.session import write_scratch

# (label, phrase) pairs: short phrases that identify a license when matched word for word.
LICENSE_PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, template) pairs: the standard notice and grant text that each license publishes for reuse.
LICENSE_TEMPLATES = (
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in "
        "compliance with the License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("gpl", "licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)


@dataclass(frozen=True)
class LicenseRules:
    """Matching rules for license detection.

    ``phrases`` must match word for word. ``templates`` match any block that contains at least the
    ``threshold`` fraction of their words. Blocks use a stride of half the template length and
    overlap enough that every template-sized passage lies entirely within one block.
    """

    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES
    threshold: float = 0.8


def _build_patterns(spark: SparkSession, rules: LicenseRules) -> DataFrame:
    specs = [(*rule, True) for rule in rules.phrases] + [
        (*rule, False) for rule in rules.templates
    ]
    if not specs:
        raise ValueError("There is no phrase and no template to look for")
    rows = (
        struct(*map(lit, (pattern_id, *spec))) for pattern_id, spec in enumerate(specs)
    )
    is_phrase = col("is_phrase")
    n_words = size("words")
    stride = when(is_phrase, 1).otherwise(ceil(n_words / 2).cast("int"))
    return (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)).alias("pattern", "label", "text", "is_phrase"))
        .select(
            "pattern",
            "label",
            "is_phrase",
            split_normalized_words(col("text")).alias("words"),
        )
        .filter(n_words > 0)
        .withColumns(
            {
                "shingle_words": lit(1),
                "block_words": n_words + stride - 1,
                "stride": stride,
                "threshold": when(is_phrase, 1.0).otherwise(rules.threshold),
            }
        )
    )


def _match_license_patterns(docs: DataFrame, rules: LicenseRules) -> ContainmentResult:
    result = find_contained_patterns(docs, _build_patterns(docs.sparkSession, rules))
    has_valid_order = ~col("is_phrase") | (col("block") == col("words"))
    return ContainmentResult(result.documents, result.matches.filter(has_valid_order))


def find_license_blocks(
    docs: DataFrame, rules: LicenseRules = LicenseRules()
) -> DataFrame:
    """Return one row per match with its ``doc_id``, ``label``, ``is_phrase`` and ``containment``.

    ``block`` holds the words of the matching block and ``start`` is its zero-based word offset.
    Duplicate input rows are reported once.
    """
    columns = "key.doc_id", "label", "is_phrase", "start", "block", "containment"
    return _match_license_patterns(docs, rules).matches.select(*columns)


def scan_licenses(docs: DataFrame, rules: LicenseRules = LicenseRules()) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a summary of license matches for every input row.

    - ``n_phrases`` counts phrase matches; ``first_word`` and ``last_word`` are their minimum and
      maximum start offsets.
    - ``phrase_labels`` and ``labels`` are sorted arrays; ``labels`` also covers template matches.
    - ``score`` is the highest containment of any match: 1 for a phrase, and 0 if nothing matches.

    A null or empty text has no words, no labels and null offsets.
    """

    def when_phrase(col_name: str) -> Column:
        return when(col("is_phrase"), col(col_name))

    result = _match_license_patterns(docs, rules)
    summary = result.matches.groupBy("key").agg(
        count_if("is_phrase").alias("n_phrases"),
        F.min(when_phrase("start")).cast("long").alias("first_word"),
        F.max(when_phrase("start")).cast("long").alias("last_word"),
        sort_array(collect_set(when_phrase("label"))).alias("phrase_labels"),
        sort_array(collect_set("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    return result.documents.join(write_scratch(summary), "key", "left").select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_phrases").alias("n_phrases"),
        "first_word",
        "last_word",
        coalesce("phrase_labels", array()).alias("phrase_labels"),
        coalesce("labels", array()).alias("labels"),
        zeroifnull("score").alias("score"),
    )
