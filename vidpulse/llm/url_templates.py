"""URL verdicts from rules and from labelled path templates.

Each host's paths form a tree of templates: segments with a digit (numbers,
ids, dates) become ``*``, and sibling branches whose labels do not differ
statistically are merged, at every depth. A template whose labelled pages are
mostly bad, after smoothing, is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.tables import landed, lookup_side, row_columns, whole_row


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; '' without one."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits, as a struct
    ``(verdict, rule)``, or null. A rule fits its host and all subdomains
    when the path starts with the rule's path."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit("/" + rest))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def path_segments(path: Column) -> Column:
    """The segments of a path, those with a digit as ``*``."""
    return F.transform(F.array_remove(F.split(path, "/"), ""), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))


def template_tree(pages: DataFrame, z: float = 1.96) -> DataFrame:
    """``(host, segments, template, labelled, bad)``: each host's observed
    segment lists with their template and its label counts.

    ``pages`` has ``host``, ``segments`` and ``bad`` (1, 0 or null). From the
    root down, the values in one place whose share of bad pages is within
    ``z`` standard errors of their siblings' merge into one ``*`` branch,
    however many there are. They merge into ``**`` where the ``*`` of the
    segments with a digit differs from its siblings and so stays apart.
    """
    def alike(n: Column, b: Column) -> Column:
        rest_n, rest_b = F.col("all_n") - n, F.col("all_b") - b
        pooled = F.col("all_b") / F.greatest(F.col("all_n"), F.lit(1))
        error = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest(n, F.lit(1)) + 1 / F.greatest(rest_n, F.lit(1))))
        gap = F.abs(b / F.greatest(n, F.lit(1)) - rest_b / F.greatest(rest_n, F.lit(1)))
        return (n == 0) | (rest_n == 0) | (gap <= z * error)

    tree = landed(pages.groupBy("host", "segments").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
                  .withColumn("template", F.col("segments")).withColumn("open", F.size("segments") > 0), "path-tree")
    done, level = tree.filter("NOT open"), 0
    while not (tree := tree.filter("open")).isEmpty():
        placed = tree.withColumn("parent", F.array_join(F.slice("template", 1, level), "/")).withColumn("child", F.get("template", F.lit(level)))
        child = placed.groupBy("host", "parent", "child").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"), F.count("*").alias("lists"))
        digits = F.col("child") == "*"
        whole = child.groupBy("host", "parent").agg(
            F.count("*").alias("values"), F.sum("n").alias("all_n"), F.sum("b").alias("all_b"),
            F.sum(F.when(digits, F.col("n")).otherwise(0)).alias("digits_n"), F.sum(F.when(digits, F.col("b")).otherwise(0)).alias("digits_b"))
        merged = F.when(alike(F.col("digits_n"), F.col("digits_b")), "*").otherwise("**")
        wild = (F.col("values") > 1) & alike(F.col("n"), F.col("b"))
        named = child.join(whole, ["host", "parent"]).select(
            "host", "parent", "child", F.when(wild, merged).otherwise(F.col("child")).alias("name"), (wild | (F.col("lists") > 1)).alias("shared"))
        # A path alone in its branch has no siblings further down.
        tree = landed(placed.join(named, ["host", "parent", "child"]).select(
            "host", "segments", "labelled", "bad",
            F.concat(F.slice("template", 1, level), F.array("name"), F.slice("template", level + 2, F.size("template"))).alias("template"),
            (F.col("shared") & (F.size("template") > level + 1)).alias("open")), "path-tree")
        done, level = done.unionByName(tree.filter("NOT open")), level + 1
    done = landed(done.drop("open"), "path-templates")
    counts = done.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    return done.select("host", "segments", "template").join(counts, ["host", "template"])


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]], max_bad: float = 0.5,
               smoothing: float = 10.0, url_col: str = "url") -> DataFrame:
    """All rows and columns of ``pages`` with a struct ``_url``: ``host``,
    ``path``, the ``rule`` that decided (or null), the path's ``template``
    and the ``verdict``, allow or block.

    ``labels`` has ``url`` and ``bad``. Without a rule, a template is blocked
    when its share of bad pages, smoothed with ``smoothing`` pages of the
    overall share, is above ``max_bad``. Null urls and urls without ``://``
    have an empty host and path; unlabelled templates are allowed.
    """
    def split(df: DataFrame, url: str) -> DataFrame:
        path = path_segments(url_path(F.col(url)))
        return df.withColumn("_host", url_host(F.col(url))).withColumn("_segments", path)

    seen = split(pages.select(F.col(url_col).alias("url")), "url").select("_host", "_segments", F.lit(None).cast("int").alias("bad"))
    known = split(labels.select("url", F.col("bad").cast("int")), "url").select("_host", "_segments", "bad")
    tree = landed(template_tree(seen.unionByName(known).toDF("host", "segments", "bad")), "url-templates")
    overall = tree.select("host", "template", "labelled", "bad").distinct().agg(
        (F.coalesce(F.sum("bad"), F.lit(0)) / F.greatest(F.sum("labelled"), F.lit(1))).alias("share")).scalar()
    purity = (F.col("bad") + smoothing * overall) / (F.col("labelled") + smoothing)
    judged = tree.select(F.col("host").alias("_host"), F.col("segments").alias("_segments"),
                         F.concat(F.lit("/"), F.array_join("template", "/")).alias("_template"), (purity > max_bad).alias("_bad"))
    own_url = pages.select(whole_row(pages), F.col(url_col).alias("_address"))
    joined = split(own_url, "_address").join(lookup_side(landed(judged, "template-verdicts")), ["_host", "_segments"], "left")
    ruled = joined.withColumn("_path", url_path(F.col("_address")))
    ruled = ruled.withColumn("_rule", matching_rule(F.col("_host"), F.col("_path"), rules))
    own = F.when(F.coalesce("_bad", F.lit(False)), "block").otherwise("allow")
    return ruled.select(*row_columns(pages, "_url"), F.struct(
        F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule.rule").alias("rule"),
        F.col("_template").alias("template"), F.coalesce("_rule.verdict", own).alias("verdict")).alias("_url"))
