"""Patient-level datasets derived from claims: visits, supplies, doses and identity."""
