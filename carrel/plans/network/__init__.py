"""Scholar collaboration network analysis and research partner recommendations."""

from carrel.plans.network.closeness import (
    interdisciplinary_partners,
    potential_collaborations,
)
from carrel.plans.network.communities import (
    collaboration_components,
    research_communities,
)
from carrel.plans.network.graph import coauthor_network
from carrel.plans.network.link_model import gnn_link_prediction
from carrel.plans.network.measures import (
    scholar_feature_propagation,
    scholar_influence,
    scholar_triangles,
)
from carrel.plans.network.partners import (
    field_similar_scholars,
    research_partner_recommendations,
)

__all__ = [
    "coauthor_network",
    "collaboration_components",
    "field_similar_scholars",
    "gnn_link_prediction",
    "interdisciplinary_partners",
    "potential_collaborations",
    "research_communities",
    "research_partner_recommendations",
    "scholar_feature_propagation",
    "scholar_influence",
    "scholar_triangles",
]
