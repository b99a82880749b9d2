"""DuckDB reference queries for the final tables of `starsift.streaming.intake`."""

from starsift.plans.feedback_sql import VALID_POSTS
from starsift.plans.preprocessing_sql import FULLY_CLEANED_REVIEWS

PROCESSED_REVIEWS = f"""
    SELECT review_id, text AS clean_text, rating, label FROM ({FULLY_CLEANED_REVIEWS})"""

FEEDBACK_LOG = VALID_POSTS
