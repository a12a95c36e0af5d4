"""Model training and scoring: ordered splits, logistic regression, trees and team ratings."""
