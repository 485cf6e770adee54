"""Licences of files, by their notices or by the nearest licence file above them.

Whole licence files, headers and single sentences are compared with licence
texts and usual notices by the cosine of their TF-IDF vectors, with document
frequencies over all files. Files without a notice take the licence of the
licence file in the nearest directory above. A licence file with another text, and
a notice that names another licence, count as "other": nothing is inherited past them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfeed.session import scratch_path

GPL_TITLE = r"(?is)\A(?!.{0,400}gnu\s+(lesser|library|affero)).{0,400}gnu\s+general\s+public\s+license"
GPL_NAME = r"(?is)\A(?!.*\b(lesser|library|affero)\b).*\b(gnu|gpl)"
NC_NAME = r"(?is)\A(?!.*(share-?alike|no-?deriv|nc-(sa|nd))).*(by-nc|non-?commercial)"
# Licence, what a text under it must say (other licences use much the same words), and a file or notice to compare with.
TEMPLATES = [
    ("Apache-2.0", r"(?i)apache\s+license", Path("Apache-2.0.txt")),
    ("Apache-2.0", r"(?i)\bapache\b", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", r"(?i)\bapache\b", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("MIT", r"(?i)permission\W+is\W+hereby\W+granted,\W+free\W+of\W+charge", Path("MIT.txt")),
    ("MIT", r"\bMIT\b", "Released under the MIT License"),
    ("GPL", GPL_TITLE, Path("GPL-2.txt")),
    ("GPL", GPL_TITLE, Path("GPL-3.txt")),
    ("GPL", GPL_NAME, "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", GPL_NAME, """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more
        details. You should have received a copy of the GNU General Public License along with this program."""),
    ("BSD", r"(?i)redistribution\W+and\W+use\W+in\W+source\W+and\W+binary", Path("BSD.txt")),
    ("BSD", r"(?i)redistribution\W+and\W+use\W+in\W+source\W+and\W+binary",
     "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", r"\bBSD\b", "Licensed under the BSD License"),
    ("CC-BY-NC", NC_NAME, "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC", NC_NAME, "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
]
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"
# Every text that a template's pattern accepts has one of these words.
CUE = r"(?i)apache|hereby|\bmit\b|\bgnu|\bgpl|redistribution|\bbsd\b|by-nc|non-?commercial"
# A grant under a licence that has a name, such as "subject to the terms of the Mozilla Public License".
NAMED = (r"(?i:\b(?:licen[sc]ed|released|distributed|available|subject|governed|covered)\b[^\n.;]{0,60}?\b(?:under|to|by)\s+(?:the\s+)?(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+)?)"
         r"(?:(?!Licen[sc]e)[A-Z][\w.+-]*,?\s+(?:v?\d[\d.]*\s+)?){1,7}(?i:licen[sc]e)\b|SPDX-License-Identifier:\s*\w")
OTHER = "other"
LOWEST = 0.5
RARE = 1000


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z]+"), lambda w: F.length(w) > 1)


def passages(path: Column, text: Column) -> Column:
    """The whole text of a licence file, and blocks between blank lines, sentences and grants that may be notices."""
    # Grants are also read from their verb on, for notices in the middle of long lines without full stops.
    grants = F.regexp_extract_all(text, F.lit(r"(?i)\b(?:licen[sc]ed|released|distributed|available)\s+under\b[^\n.;]{0,80}"), F.lit(0))
    parts = F.concat(F.split(text, r"\n[\x20\t\r]*\n"), F.split(text, r"\n|(?<=[.;])\s"), grants)
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(whole, F.filter(parts, lambda part: part.rlike(CUE))))


def notice_licences(files: DataFrame, lowest: float = LOWEST) -> DataFrame:
    """(path, licence, cosine): the best template of each file that has a notice, or "other" and 0.

    Texts are read twice: for their terms, and for passages that may be notices."""
    spark, n_files, folder = files.sparkSession, files.count(), scratch_path(files.sparkSession, "licences")
    texts = [(i, (Path(__file__).parent / "licence_texts" / body).read_text() if isinstance(body, Path) else body)
             for i, (_, _, body) in enumerate(TEMPLATES)]
    templates = spark.createDataFrame(texts, "template int, body string").select(
        "template", F.explode(words(F.col("body"))).alias("term")).groupBy("template", "term").agg(F.count("*").alias("n"))
    # Terms in fewer than one of RARE files weigh alike, so the table of the others stays small however many files there are.
    shown = files.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).groupBy("term").agg(
        F.count("*").alias("files")).where(F.col("files") >= n_files / RARE)
    shown.write.parquet(f"{folder}/terms")
    shown = spark.read.parquet(f"{folder}/terms")
    often = F.greatest(F.coalesce("files", F.lit(0)), F.lit(n_files / RARE))
    weight = (1 + F.log(F.col("n"))) * (1 + F.log((1 + n_files) / (1 + often)))
    weighted = templates.join(shown, "term", "left").select("template", "term", weight.alias("weight"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    shares = weighted.join(F.broadcast(norms), "template").groupBy("term").pivot("template", list(range(len(TEMPLATES)))).agg(
        F.first(F.col("weight") / F.col("norm")))
    known = shown.join(shares, "term", "full")

    fits = F.array(*[F.col("passage").rlike(says) for _, says, _ in TEMPLATES])
    whole, text = F.col("path").rlike(LICENCE_FILE), F.col("text")
    foreign = (whole & text.rlike(r"\S")) | text.rlike(NAMED)
    cued = files.select("path", foreign.alias("foreign"), F.when(text.rlike(CUE), passages(F.col("path"), text)).alias("passages"))
    cued.where("foreign or passages is not null").select("path", "foreign", F.explode_outer("passages").alias("passage")).select(
        "path", "foreign", F.xxhash64("passage").alias("id"), fits.alias("fits"), words(F.col("passage")).alias("terms")).write.parquet(f"{folder}/passages")
    found = spark.read.parquet(f"{folder}/passages")
    terms = found.where(F.exists("fits", lambda fit: fit)).select("path", "id", "fits", F.explode("terms").alias("term")).groupBy(
        "path", "id", "fits", "term").agg(F.count("*").alias("n")).join(F.broadcast(known), "term", "left")
    dots = [F.sum(F.col("weight") * F.col(str(i))).alias(f"dot{i}") for i in range(len(TEMPLATES))]
    sums = terms.withColumn("weight", weight).groupBy("path", "id", "fits").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), *dots)
    matches = [F.struct(F.when(F.col("fits")[i], F.coalesce(f"dot{i}", F.lit(0.0)) / F.col("norm")).alias("cosine"),
                        F.lit(licence).alias("licence")) for i, (licence, _, _) in enumerate(TEMPLATES)]
    best = sums.select("path", F.array_max(F.array(*matches)).alias("match"))
    known = best.groupBy("path").agg(F.max("match").alias("match")).where(F.col("match.cosine") >= lowest).select(
        "path", "match.licence", "match.cosine")
    other = found.where("foreign").select("path").distinct().select("path", F.lit(OTHER).alias("licence"), F.lit(0.0).alias("cosine"))
    known.union(other).groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("best")).select(
        "path", "best.licence", "best.cosine").write.parquet(f"{folder}/notices")
    return spark.read.parquet(f"{folder}/notices")


def file_licences(files: DataFrame) -> DataFrame:
    """(path, licence, found_in) of every distinct path in `files` (path, text).

    `found_in` is the file itself, the licence file it inherits from, or null
    with a null licence. Files with a null path are left out; null and blank texts have no
    notice. Of rows that share a path, the notice most like a template counts, and of licence
    files in one folder the first by name. No files give no rows."""
    rows = files.where("path is not null").select("path", "text")
    notices = notice_licences(rows)
    folder = lambda path: F.regexp_extract(path, "^(.*)/[^/]*$", 1)
    given = notices.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder(F.col("path")).alias("above")).agg(
        F.min(F.struct("path", "licence")).alias("given"))
    paths = rows.select("path").distinct().withColumn("folder", folder(F.col("path")))
    steps = F.split("folder", "/")
    above = paths.select("folder").distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))).alias("up"))
    inherited = above.select("folder", "up.depth", "up.above").join(given, "above").groupBy("folder").agg(
        F.max(F.struct("depth", "given")).alias("nearest"))
    return paths.join(notices, "path", "left").join(inherited, "folder", "left").select(
        "path", F.coalesce("licence", "nearest.given.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.given.path")).alias("found_in"))
