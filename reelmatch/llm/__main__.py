from reelmatch.llm.cli import main

main()
