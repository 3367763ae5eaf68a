"""salesmart.operators"""
