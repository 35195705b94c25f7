"""Find licence notices in documents by diagonal voting.

Each pair of neighbouring words is joined to the places where it stands in known notices.
Hits of one notice with the same difference between the place in the document and that in
the notice lie on one diagonal and vote for the same copy; neighbouring diagonals are
merged, as a copy may miss or add words. Each copy must then have enough places of its notice in
their order, and all that tell it from similar ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmkit.session import table_path

#: Phrases that must stand word by word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Paragraphs of common licences and their notices by label, lower case and without punctuation. A word after ``=``
#: tells the licence from similar ones: it must follow the word before it.
NOTICES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated =documentation files",
        "the above copyright notice and this permission notice shall be included in all copies or substantial =portions of the software"],
    "apache-2.0": [
        "licensed under the apache =license version =2 0 the license you may not use this file except in compliance with the license",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied",
        "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to "
        "reproduce prepare derivative works of publicly display publicly perform sublicense and distribute the work"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution",
        "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not "
        "limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted =provided that "
            "the above copyright notice and this permission notice appear in all copies"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla =public license v 2 0 if a copy of the mpl was not distributed "
                "with this file you can obtain one at"],
    "epl": ["this program and the accompanying materials are made available under the terms of the eclipse =public license"],
    "boost": ["permission is hereby granted free of charge to any person or =organization obtaining a copy of the software and accompanying "
              "documentation covered by this license"],
    "unlicense": ["this is free and unencumbered software released into the public domain",
                  "anyone is free to copy modify publish use compile sell or distribute this software either in source code form or as a compiled binary"],
    "cc0": ["to the extent possible under law the author has waived all copyright and related or neighboring =rights to this work"],
    **{label: [
        f"this {work} is free software you can redistribute it and or modify it under the terms of the {name} =public license",
        f"this {work} is distributed in the hope that it will be useful but without any warranty without even the implied warranty of "
        f"merchantability or fitness for a particular purpose see the {name} =public license for more details",
        f"you should have received a copy of the {name} =public license along with this {work}"]
       for label, work, name in (("gpl-notice", "program", "gnu =general"), ("lgpl", "library", "gnu =lesser =general"),
                                 ("agpl", "program", "gnu =affero =general"))},
    **{f"cc-{code}": [f"this work is licensed under a creative =commons =attribution {terms}={version} license" for version in (
        "4 0 international", "3 0 unported")]
       for code, terms in (("by-notice", ""), ("by-sa", "=sharealike "), ("by-nc", "=noncommercial "), ("by-nd", "=noderivatives "),
                           ("by-nc-sa", "=noncommercial =sharealike "), ("by-nc-nd", "=noncommercial =noderivatives "))},
}
#: Pairs made of these words alone are too common to vote.
COMMON = {"a", "and", "any", "are", "free", "in", "is", "it", "of", "or", "the", "this", "to", "under", "use", "with", "you", "0", "2", "4"}
#: Diagonals at most so many words apart are merged.
SHIFT = 3
#: Least share of a notice's voting pairs that a copy must have.
LEAST_VOTES = 0.6


def templates(spark: SparkSession) -> DataFrame:
    """Every voting pair of words: its text and label, its place there, the number of voting pairs and the places that a copy must have."""
    rows = []
    texts = [(True, label, text) for text, label in PHRASES.items()] + [(False, label, text) for label, all_ in NOTICES.items() for text in all_]
    for number, (exact, label, text) in enumerate(texts):
        words = text.split()
        telling = [k - 1 for k, word in enumerate(words) if word.startswith("=") or exact and k]
        words = [word.lstrip("=") for word in words]
        pairs = [(k, a, b) for k, (a, b) in enumerate(zip(words, words[1:])) if k in telling or not {a, b} <= COMMON]
        rows += [(number, label, exact, k, len(pairs), telling, a, b) for k, a, b in pairs]
    table = spark.createDataFrame(
        rows, "template int, label string, exact boolean, place int, votes_needed int, telling array<int>, a string, b string")
    return table.select("template", "label", "exact", "place", "votes_needed", "telling", F.xxhash64("a", "b").alias("pair"))


def in_order(hits: Column) -> Column:
    """The largest number of hits (at, place) in which both numbers rise.

    Keeps, for each number of hits in order, the least place at which so many can end.
    """
    def longer(ends: Column, hit: Column) -> Column:
        place = hit["place"]
        lowered = F.transform(ends, lambda end, k: F.when((end >= place) & ((k == 0) | (F.get(ends, k - 1) < place)), place).otherwise(end))
        return F.when((F.size(ends) == 0) | (F.element_at(ends, -1) < place), F.concat(ends, F.array(place))).otherwise(lowered)

    # Of hits at one word only one can count, so the later places come first.
    ordered = F.array_sort(hits, lambda a, b: F.when(a["at"] != b["at"], F.signum(a["at"] - b["at"])).otherwise(F.signum(b["place"] - a["place"])).cast("int"))
    return F.size(F.aggregate(ordered, F.expr("cast(array() as array<int>)"), longer))


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of each document.

    Words are runs of letters, digits and characters beyond ASCII, in lower case; a null
    text has none. ``docs`` needs doc_id and text and should be a stored table; other
    columns are ignored. Returns one row per input row, repeated rows included: doc_id, n_words,
    n_base (places of exact phrases), first_word and last_word (their smallest and
    largest start, from 0, else null), base_labels and labels (with those of notices;
    sorted, comma-joined, empty if none), score (the best copy's share of its notice, 1 for a phrase).
    """
    text = F.lower(F.coalesce("text", F.lit("")))
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.regexp_extract_all(
        text, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0)).alias("words"))
    pairs = words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), F.when(F.size("words") > 1, F.transform(
        F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1)))).alias("pairs"))
    places = pairs.select("doc_id", "row", "n_words", F.posexplode_outer("pairs").alias("at", "pair"))
    # A few hundred rows, whatever the documents. The first place of each document stays, so that none is lost.
    hits = places.join(F.broadcast(templates(docs.sparkSession)), "pair", "left").filter("label is not null or coalesce(at, 0) = 0")

    document, template = ["row", "doc_id", "n_words"], ["template", "label", "exact", "votes_needed", "telling"]
    diagonals = hits.repartition("row").groupBy(*document, *template, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > SHIFT), F.lit(True))
    hit = lambda place: F.struct((F.col("diagonal") + place).alias("at"), place.alias("place"))
    copies = diagonals.withColumn("new", apart.cast("int")).withColumn("copy", F.sum("new").over(order)).groupBy(
        *document, *template, "copy").agg(F.min("diagonal").cast("long").alias("start"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                                          F.flatten(F.collect_list(F.transform("places", hit))).alias("hits"))
    # A place counts once, however often its words are repeated nearby, and only in the notice's order.
    enough = lambda places: places / F.col("votes_needed") >= LEAST_VOTES
    likely = enough(F.size("places")) & (F.size(F.array_except("telling", "places")) == 0)
    kept = F.when(likely, F.when(F.col("exact"), F.size("places")).otherwise(in_order(F.col("hits"))))
    found = copies.withColumn("kept", kept).withColumn("share", F.when(enough(F.col("kept")), F.col("kept") / F.col("votes_needed")))
    exact = F.col("exact") & F.col("share").isNotNull()
    labels = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy(*document).agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"), labels(exact).alias("base_labels"),
        labels(F.col("share").isNotNull()).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan(spark.read.parquet(table_path(tables_dir, "documents")))
