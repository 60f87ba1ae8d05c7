"""Models fitted to forecast errors: bias correction, risk estimation, blending and clustering."""
