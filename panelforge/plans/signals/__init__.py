"""Monthly evaluation of how well signals predict next-month returns."""
