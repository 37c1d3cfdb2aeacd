"""Models trained on minute features: isolation forests, regimes, fault risk, motor temperature."""
