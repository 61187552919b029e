"""Data integrity audits. Each returns the violating rows; an empty result means the rule passes."""
