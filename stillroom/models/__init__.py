"""Models for imputing missing values and matching products that have no shared join key."""
