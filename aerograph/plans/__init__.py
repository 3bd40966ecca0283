"""Physical-plan helpers: size-checked broadcasts, lineage cuts, numbering."""

from aerograph.plans.dealing import deal
from aerograph.plans.joins import bounded_broadcast
from aerograph.plans.lineage import checkpoint_dir, cut_lineage, materialise

__all__ = ["bounded_broadcast", "checkpoint_dir", "cut_lineage", "deal", "materialise"]
