"""Models for demand, price elasticity, loss risk, freight and store similarity."""
