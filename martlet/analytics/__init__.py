"""Revenue, buyer, seller, delivery and market basket analytics built on the star schema."""
