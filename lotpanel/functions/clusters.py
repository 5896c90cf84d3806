"""Department clusters: an ordered keyword rule on the stripped department name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpanel.functions.text import ustrip

# Ordered rule (keywords -> cluster); the first rule whose keyword is contained wins.
# '醫學' is tested before '口腔'/'牙', so '牙醫學系' maps to '醫學相關'.
DEPT_CLUSTER_RULES: list[tuple[tuple[str, ...], str]] = [
    (("通識",), "通識"),
    (("體育",), "體育"),
    (("醫學",), "醫學相關"),
    (("護理",), "護理"),
    (("藥學",), "藥學"),
    (("公衛", "公共衛生"), "公衛"),
    (("口腔", "牙"), "口腔醫學"),
    (("管理",), "管理"),
    (("人文", "人社"), "人文社會"),
    (("資訊", "電機", "工程"), "資訊工程"),
    (("營養", "保健"), "營養保健"),
    (("軍訓",), "軍訓"),
]
DEFAULT_CLUSTER = "其他"


def dept_cluster(department: Column | str) -> Column:
    """Cluster label of a department column; NULL departments fall to the default."""
    d = ustrip(department)
    expr = None
    for keywords, label in DEPT_CLUSTER_RULES:
        cond = None
        for kw in keywords:
            c = d.contains(kw)
            cond = c if cond is None else (cond | c)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_CLUSTER))
