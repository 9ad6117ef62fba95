"""Detect each file's licence from its own text or from the nearest ancestor licence file.

Candidate passages are compared with licence templates by the cosine similarity of their sparse
TF-IDF vectors. Inverse document frequency is computed over the templates, so it emphasises terms
that distinguish licences, and a file's score does not depend on the rest of the corpus. Dot
products are computed with a join on terms, and passages shared by many files are scored once.
Passages are pruned before that join only if they provably cannot reach the threshold.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmoat.functions.text import or_default
from logmoat.llm.batches import annotate, resolve_passthrough_columns, named
from logmoat.llm.license_templates import standard_templates
from logmoat.primitives.lookup import join_lookup
from logmoat.scratch import stage

UNKNOWN_LICENSE = "NOASSERTION"

_OUTPUT_COLUMNS = ("license", "similarity", "origin", "license_path")
_LICENSE_FILE = r"(?i)(?:\A|/)(?:(?:un)?licen[cs]e|copying)(?:[-._][^/]*)?\z"
_LEADING_COMMENT = (
    r"(?s)\A\s*+(?:/\*.*?\*/|<!--.*?-->|(?:[ \t]*+(?:#|//|--|;)[^\n]*+\n?)++)"
)
_PARAGRAPH_BREAK = r"\n[ \t\r#/*;-]*+\n"
_TERM = r"[a-z]+|[0-9]+(?:\.[1-9][0-9]*)?"
_ZERO_MINOR_VERSION = r"\.0(?<=[0-9]\.0)(?![0-9])"
# Similarities are rounded before the threshold check, so the pruning bounds need a tolerance.
_ROUNDING_TOLERANCE = 1e-6


def scan_licenses(
    files: DataFrame,
    templates: Iterable[tuple[str, str]] | None = None,
    threshold: float = 0.6,
    path: str = "path",
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``origin`` and ``license_path`` to every row.

    A file's passages are its leading comment, paragraphs and lines, plus the full text if it is
    named like LICENSE or COPYING. Each passage matches its most similar template, provided the
    cosine similarity reaches ``threshold``. The match with the highest evidence score (similarity
    times the template's norm) is selected; ties go to the licence name that sorts last. A one-word
    paragraph or line must use a template's exact spelling or be upper-case: "MIT" names a licence,
    while "Mit." is prose.

    ``origin`` is ``license_file`` or ``header`` when a file declares its own licence. Otherwise it
    is ``inherited``, and ``license_path`` points to the licence file in the nearest ancestor
    directory. A licence file that matches no template is reported as :data:`UNKNOWN_LICENSE` and
    blocks inheritance from higher directories. If no licence applies, all four columns are null.

    ``templates`` holds (licence, text) pairs. Null or empty text declares no licence, and a row
    without a path inherits none. Duplicate rows are preserved. The columns in ``keep`` (all by
    default) are passed through, except those with the same name as an output column.
    """
    passthrough_cols, aliases = resolve_passthrough_columns(
        files, keep, _OUTPUT_COLUMNS
    )
    is_license_file = or_default(named(path).rlike(_LICENSE_FILE), False)
    vectors = _TemplateVectors(list(templates or standard_templates()), threshold)
    content = named(text).cast("string")
    text_blocks = F.when(is_license_file, content), F.regexp_extract(
        content, _LEADING_COMMENT, 0
    )
    rows = files.select(
        *map(named, passthrough_cols),
        named(path).cast("string"),
        F.regexp_extract(named(path), r"(?s)\A.*/", 0),
        is_license_file,
        F.array_remove(F.array_compact(F.array(*text_blocks)), ""),
        content,
    ).toDF(*aliases, "path", "directory", "is_license_file", "wholes", "text")

    def extract_candidate_passages(texts: pa.Array) -> list:
        candidates = (
            filter(vectors.may_match, _split_passages(doc)) for doc in texts.to_pylist()
        )
        return [
            [
                [part for part in parts if not vectors.is_stray_word(part)]
                for parts in candidates
            ]
        ]

    scanned = annotate(
        rows,
        "text",
        "parts array<string>",
        extract_candidate_passages,
        keep=rows.columns[:-1],
    )
    scanned = scanned.withColumn("passages", F.array_union("wholes", "parts"))
    scanned = stage(scanned.drop("wholes", "parts")).withColumn(
        "statement", F.xxhash64("passages")
    )

    index = vectors.term_index(files.sparkSession), vectors.unseen_idf
    statements = (
        scanned.filter("size(passages) > 0").select("statement", "passages").distinct()
    )
    matched = join_lookup(
        scanned, _best_matches(statements, index, threshold), ["statement"]
    )
    declared = F.struct(
        F.zeroifnull("match.evidence").alias("evidence"),
        or_default("match.license", UNKNOWN_LICENSE).alias("license"),
        "match.similarity",
        "path",
    )
    matched = matched.withColumn(
        "own", F.when(F.expr("is_license_file OR match IS NOT NULL"), declared)
    )
    origin = """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
        WHEN above IS NOT NULL THEN 'inherited' END"""
    resolved = F.coalesce("own", "above")
    return (
        join_lookup(matched, _nearest_license_files(matched), ["directory"])
        .select(
            *aliases,
            resolved["license"],
            resolved["similarity"],
            F.expr(origin),
            resolved["path"],
        )
        .toDF(*passthrough_cols, *_OUTPUT_COLUMNS)
    )


def extract_terms(text: str) -> list[str]:
    """Tokenize a text into lower-case words and version numbers."""
    normalized = text.lower().replace("licenc", "licens")
    return re.findall(_TERM, re.sub(_ZERO_MINOR_VERSION, "", normalized))


def _extract_terms_expr(text: Column) -> Column:
    """Build the Spark expression equivalent to :func:`extract_terms`."""
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(
        F.regexp_replace(normalized, _ZERO_MINOR_VERSION, ""), F.lit(_TERM), 0
    )


def _split_passages(text: str) -> Iterable[str]:
    """Return the distinct paragraphs and lines of a text."""
    return dict.fromkeys([*re.split(_PARAGRAPH_BREAK, text), *text.split("\n")])


class _TemplateVectors:
    """Inverted index of the templates' unit TF-IDF vectors, with the IDF for unseen terms."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        counts = [Counter(extract_terms(text)) for _, text in templates]
        doc_freqs = Counter(term for terms in counts for term in terms)
        if not doc_freqs:
            raise ValueError("The templates hold no words.")
        self.unseen_idf = 1 + math.log(1 + len(templates))
        self._idf = {
            term: self.unseen_idf - math.log(1 + freq)
            for term, freq in doc_freqs.items()
        }
        self._least_square = max(threshold - _ROUNDING_TOLERANCE, 0) ** 2
        self._spellings = {
            word for _, text in templates for word in re.findall(_TERM, text, re.I)
        }
        self._postings = defaultdict(list)
        self._heavy_terms = set()
        for template_id, ((license_id, _), terms) in enumerate(zip(templates, counts)):
            weights = {term: self._weight(term, count) for term, count in terms.items()}
            norm = math.hypot(*weights.values())
            sum_of_squares = 0.0
            template = {"template": template_id, "license": license_id, "norm": norm}
            for term in sorted(weights, key=weights.get):
                self._postings[term].append(
                    {**template, "unit_weight": weights[term] / norm}
                )
                sum_of_squares += (weights[term] / norm) ** 2
                if sum_of_squares >= self._least_square:
                    self._heavy_terms.add(term)

    def term_index(self, spark: SparkSession) -> DataFrame:
        """Return each term with its IDF and its normalized weight in each template that uses it."""
        rows = [
            {"term": term, "idf": self._idf[term], "postings": postings}
            for term, postings in self._postings.items()
        ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    def may_match(self, passage: str) -> bool:
        """Return False only if the passage's similarity to every template is below the threshold.

        Cosine similarity is bounded by the norm of either unit vector over their shared terms. A
        template's low-weight terms cannot reach the threshold on their own, so a match requires a
        high-weight term. Enough of the passage's norm must also come from the template vocabulary.
        """
        terms = extract_terms(passage)
        if self._heavy_terms.isdisjoint(terms):
            return False
        counts = Counter(terms)
        shared_terms = counts.keys() & self._idf.keys()
        shared_sq_norm = sum(
            self._weight(term, counts[term]) ** 2 for term in shared_terms
        )
        min_unseen_sq_norm = (len(counts) - len(shared_terms)) * self.unseen_idf**2
        return shared_sq_norm >= self._least_square * (
            shared_sq_norm + min_unseen_sq_norm
        )

    def is_stray_word(self, passage: str) -> bool:
        """Check for a one-word passage that is neither upper-case nor spelled as in a template."""
        words = re.findall(_TERM, passage, re.I)
        is_license_name = any(
            word in self._spellings or word.isupper() for word in words
        )
        return not is_license_name and len(set(extract_terms(passage))) == 1

    def _weight(self, term: str, count: int) -> float:
        return (1 + math.log(count)) * self._idf[term]


def _best_matches(
    statements: DataFrame, index: tuple[DataFrame, float], threshold: float
) -> DataFrame:
    """Return the ``match`` with the highest evidence score per statement, if there is one."""
    terms, unseen_idf = index
    passage_keys = ["statement", "passage_no"]
    counts = (
        statements.select(
            "statement", F.posexplode("passages").alias("passage_no", "passage")
        )
        .select(
            *passage_keys,
            F.explode(_extract_terms_expr(F.col("passage"))).alias("term"),
        )
        .groupBy(*passage_keys, "term")
        .count()
    )
    weight = (1 + F.log("count")) * or_default("idf", unseen_idf)
    passage_norm = F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*passage_keys))
    )
    vectors = join_lookup(counts, terms, ["term"]).withColumn(
        "weight", weight / passage_norm
    )
    similarities = (
        vectors.select(*passage_keys, "weight", F.inline("postings"))
        .groupBy(*passage_keys, "template", "license", "norm")
        .agg(
            F.round(F.sum(F.col("weight") * F.col("unit_weight")), 9).alias(
                "similarity"
            )
        )
        .filter(F.col("similarity") >= threshold)
    )
    closest = F.max(F.struct("similarity", "license", "norm")).alias("closest")
    matches = (
        similarities.groupBy(*passage_keys)
        .agg(closest)
        .select("statement", "closest.*")
    )
    evidence = (F.col("similarity") * F.col("norm")).alias("evidence")
    best_match = F.max(F.struct(evidence, "license", "similarity"))
    return matches.groupBy("statement").agg(best_match.alias("match"))


def _nearest_license_files(matched: DataFrame) -> DataFrame:
    """Join each directory to its ancestors and return the nearest licence file as ``above``.

    Directories end in a slash, except the root of relative paths, which is empty.
    """
    licensed_dirs = (
        matched.filter("is_license_file")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max("own").alias("own"))
    )
    depths = F.sequence(F.lit(0), F.regexp_count("directory", F.lit("/")))
    ancestor = "if(depth = 0, '', concat(substring_index(directory, '/', depth), '/'))"
    ancestors = (
        matched.select("directory")
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr(ancestor))
    )
    candidates = join_lookup(ancestors, licensed_dirs, ["ancestor"]).filter(
        "own IS NOT NULL"
    )
    return candidates.groupBy("directory").agg(F.max_by("own", "depth").alias("above"))
