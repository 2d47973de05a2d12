"""Traffic, keyword and topic analysis of homepage articles, and content recommendations."""

from carrel.plans.homepage.content import (
    article_keywords,
    article_themes,
    hot_keywords,
    reposted_articles,
)
from carrel.plans.homepage.interests import (
    reader_interest_points,
    reader_keyword_interests,
    user_column_interests,
)
from carrel.plans.homepage.popularity import (
    article_popularity,
    homepage_content_plan,
    personal_homepage,
)
from carrel.plans.homepage.traffic import approx_unique_readers, column_article_traffic

__all__ = [
    "approx_unique_readers",
    "article_keywords",
    "article_popularity",
    "article_themes",
    "column_article_traffic",
    "homepage_content_plan",
    "hot_keywords",
    "personal_homepage",
    "reader_interest_points",
    "reader_keyword_interests",
    "reposted_articles",
    "user_column_interests",
]
