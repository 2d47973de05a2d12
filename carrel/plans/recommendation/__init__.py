"""Book, article and course recommendations."""

from carrel.plans.recommendation.content import (
    content_article_recommendations,
    content_book_recommendations,
    course_recommendations,
)
from carrel.plans.recommendation.seasonal import semester_adjusted_recommendations

__all__ = [
    "content_article_recommendations",
    "content_book_recommendations",
    "course_recommendations",
    "semester_adjusted_recommendations",
]
