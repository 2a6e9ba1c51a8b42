"""Machine learning counterparts to the rule-based matching, retry and extraction logic."""
