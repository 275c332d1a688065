"""Table operators.

* ``explore``     - profiling, projection, filters, typed describe, calendar aggregates, top rows.
* ``versions``    - the latest version of each key, and collapsing copies.
* ``cleaning``    - strict recodes, null filling, category codes, clean/quarantine splits.
* ``sequences``   - set membership, even values and elements, list sums, palindromes.
* ``features``    - vectors, label and category indexes, keyed splits, pipelines.
* ``supervised``  - forest, linear regression, tree, perceptron, linear SVM, coefficients.
* ``clustering``  - k-means, bisecting k-means, assignments, costs, centres, profiles.
* ``point_blocks`` - points packed into blocks of numbers, for the rounds of ``clustering``.
* ``tuning``      - keyed holdout and k-fold search, fitted concurrently.
* ``metrics``     - accuracy, RMSE.
* ``merge``       - idempotent, partition-scoped merges into parquet tables.
* ``persistence`` - keeping an input cached for a multi-pass step.
"""
